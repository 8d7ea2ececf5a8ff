"""Counts over the raw text archive and the volume report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.functions.report import report_json


def volume_by_batch(archive: DataFrame, batch: str = "batch_ms") -> DataFrame:
    """Per batch folder: its number of lines and their UTF-8 bytes, line ends excluded."""
    return archive.groupBy(batch).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    )


def count_lines(archive: DataFrame) -> DataFrame:
    """One row, `lines`: every archived line, blank, fragment, malformed and repeated ones included."""
    return archive.agg(F.count(F.lit(1)).alias("lines"))


def volume_report(archive: DataFrame, data_hash: str, data_type: str = "101") -> DataFrame:
    """One row: the caller's labels, the line count as decimal text, and the report's JSON text.

    The count is cumulative over the whole archive. No credential is part of
    the report; whoever delivers it adds its own.
    """
    counted = count_lines(archive)
    amount = F.col("lines").cast("string")
    return counted.select(
        F.lit(data_hash).alias("dataHash"),
        F.lit(data_type).alias("dataType"),
        amount.alias("dataAmount"),
        report_json(F.lit(data_hash), F.lit(data_type), amount).alias("report"),
    )
