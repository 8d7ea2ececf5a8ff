"""The volume report: a count rendered as a JSON object with caller labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_json(data_hash: Column, data_type: Column, data_amount: Column) -> Column:
    """JSON text with exactly the keys dataHash, dataType and dataAmount, all strings."""
    return F.to_json(F.struct(data_hash.alias("dataHash"), data_type.alias("dataType"),
                              data_amount.alias("dataAmount")))
