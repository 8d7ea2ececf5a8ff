"""Hashes of the raw archive that do not depend on how its lines are ordered or filed."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.functions.dates import utc_date

# Ship this module's code with the job, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _hash_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each batch from line hashes that arrive in order, held a few thousand at a time."""
    batch_ms, lines, digest = None, 0, hashlib.sha256()

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"batch_ms": [batch_ms], "lines": [lines], "batch_hash": [digest.hexdigest()]})

    for part in parts:
        stamps = part.column("batch_ms").to_numpy()
        starts = np.flatnonzero(np.diff(stamps, prepend=stamps[:1] - 1))
        bounds = np.append(starts, len(stamps)).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(bounds, part.column("line_hash").cast(pa.string())), "")
        for stamp, count, text in zip(stamps[starts].tolist(), np.diff(bounds).tolist(), joined):
            if stamp != batch_ms:
                if lines:
                    yield finished()
                batch_ms, lines, digest = stamp, 0, hashlib.sha256()
            lines += count
            digest.update(text.as_buffer())
    if lines:
        yield finished()


def batch_hashes(archive: DataFrame) -> DataFrame:
    """Per batch: batch_ms, lines and batch_hash, the SHA-256 of its lines' hashes in ascending order.

    A hash over a batch has to read it in one sequence. Spark sorts the 64-character
    line hashes, on disk if need be, and one task streams those of a batch
    through the hash, so a batch of any size fits in memory.
    """
    lines = archive.select("batch_ms", F.sha2("value", 256).alias("line_hash"))
    ordered = lines.repartition("batch_ms").sortWithinPartitions("batch_ms", "line_hash")
    return ordered.mapInArrow(_hash_batches, "batch_ms bigint, lines bigint, batch_hash string")


def day_hashes(archive: DataFrame) -> DataFrame:
    """Per UTC day: day, batches, lines and day_hash, over its batches with their stamps in ascending order."""
    entry = F.struct("batch_ms", F.concat(F.col("batch_ms").cast("string"), F.lit(":"), "batch_hash").alias("text"))
    return batch_hashes(archive).groupBy(utc_date(F.timestamp_millis("batch_ms")).alias("day")).agg(
        F.count("*").alias("batches"), F.sum("lines").alias("lines"),
        F.sha2(F.array_join(F.sort_array(F.collect_list(entry))["text"], ""), 256).alias("day_hash"),
    )


def data_hash(days: DataFrame) -> str:
    """The hash of all day hashes in ascending order of days."""
    joined = F.array_join(F.sort_array(F.collect_list(F.struct("day", "day_hash")))["day_hash"], "")
    return days.agg(F.sha2(joined, 256)).first()[0]
