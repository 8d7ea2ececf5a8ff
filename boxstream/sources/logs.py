"""Collector log trees on a file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxstream.schema import LOG_FILE_SCHEMA


def list_log_files(spark: SparkSession, root: str, skip_unreadable: bool = False) -> DataFrame:
    """Every file under `root`, at any depth and with any extension, with its bytes.

    Spark's binaryFile source skips names starting with '_' or '.'. With
    skip_unreadable, files that vanish or fail to read are skipped instead
    of failing the job.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if skip_unreadable:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    return reader.load(root)


def stream_log_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under `root` as they appear; each file is picked up once per checkpoint."""
    reader = spark.readStream.format("binaryFile").schema(LOG_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root)


def read_log_lines(spark: SparkSession, root: str, skip_unreadable: bool = True) -> DataFrame:
    """Lines of every file under `root` through Spark's splittable text source: path, line_no, line.

    This is the form for large log trees: a big plain file is split over
    many tasks instead of being read whole into one row, and .gz files are
    decompressed by the source. Line numbers are found without grouping a
    file: each split counts its lines, a prefix sum over the (small) table
    of splits gives each split's first line number, and a row's number is
    its position inside its split, from monotonically_increasing_id, which
    rises by one per row within a task. Invalid UTF-8 becomes U+FFFD.

    With skip_unreadable, files that cannot be read (such as a '.gz' that
    is not gzip) are skipped by the source and logged in executor logs.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from boxstream.functions.text import decode_utf8, strip_bom

    reader = spark.read.option("recursiveFileLookup", "true")
    if skip_unreadable:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    raw = reader.text(root).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    blocks = raw.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(blocks, ["path", "_block"])
    line_no = (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("bigint")
    text = decode_utf8(F.col("value").cast("binary"))
    text = F.when(line_no == 1, strip_bom(text)).otherwise(text)
    return numbered.select("path", line_no.alias("line_no"), text.alias("line"))
