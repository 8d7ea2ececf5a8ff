"""The raw archive rewritten in fewer, larger folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.files import rename_folder
from boxstream.functions.dates import utc_date


def compact_by_day(archive: DataFrame, out: str) -> DataFrame:
    """Write archived lines (batch_ms, value) with one folder per UTC day of their batch; returns what was written.

    The new archive is written beside its final place and moves there, to
    out/days, only if it holds as many lines of every batch as the old one. The
    old archive stays as it is, and so does every line.
    """
    spark = archive.sparkSession
    dated = archive.select(utc_date(F.timestamp_millis("batch_ms")).alias("archive_date"), "batch_ms", "value")
    # Days are gathered for large files; a day too large for one task is split.
    dated.hint("rebalance", "archive_date").write.partitionBy("archive_date").parquet(f"{out}/unchecked")
    schema = "archive_date date, batch_ms bigint, value string"
    old, new = (rows.groupBy("batch_ms").agg(F.count("*").alias(name)) for rows, name in ((archive, "old"), (spark.read.schema(schema).parquet(f"{out}/unchecked"), "new")))
    wrong = old.join(new, "batch_ms", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    if first := wrong.first():
        raise RuntimeError(f"compacted archive {out}/unchecked is incomplete: batch {first.batch_ms} has {first.new} of {first.old} lines")
    rename_folder(spark, f"{out}/unchecked", f"{out}/days")
    return spark.read.schema(schema).parquet(f"{out}/days").select("archive_date", "batch_ms", "value")
