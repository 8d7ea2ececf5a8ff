"""Device row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def device_key(uuid: str | Column = "uuid", android_id: str | Column = "androidId") -> Column:
    """uuid + "_" + androidId as exact text; null when either part is null.

    concat (not concat_ws) keeps a missing part from silently vanishing.
    Keys are ambiguous by design: ("a_b", "c") and ("a", "b_c") both give "a_b_c".
    """
    return F.concat(F.col(uuid) if isinstance(uuid, str) else uuid, F.lit("_"),
                    F.col(android_id) if isinstance(android_id, str) else android_id)
