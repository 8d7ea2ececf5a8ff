"""The input tables, read from a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxstream.schema import TOPIC_RECORD_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's Parquet files, as they appear.

    A glob is used so that a table stored as a single file streams as well
    as one stored as a folder of files.
    """
    schema = schema or spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def stream_topic_table(spark: SparkSession, folder: str, name: str = "device_messages", max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records kept as Parquet in the Kafka source's shape, read as a stream."""
    return stream_table(spark, folder, name, TOPIC_RECORD_SCHEMA, max_files_per_trigger)
