"""Streaming jobs over the topic and log tables.

Each job reads its table as a stream, runs a micro-batch query to the end of
the available data in a fresh folder under the work root, and returns what
its sinks hold, read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstream.functions.text import decode_utf8
from boxstream.operators.cells import to_cells
from boxstream.plans.devices import device_state, table_rows
from boxstream.plans.logs import DEVICE_TOPIC
from boxstream.schema import LOG_FILE_SCHEMA, STORED_FIELDS
from boxstream.session import new_work_dir
from boxstream.sinks.tables import write_table
from boxstream.sources.tables import stream_table, stream_topic_table
from boxstream.sources.topic import decode_records, subscribed
from boxstream.streaming.batch_sql import start_sql_over_batches
from boxstream.streaming.ingest import (
    IngestLayout,
    logged_batches,
    read_archive,
    read_device_table,
    start_ingest,
)
from boxstream.streaming.publish import start_publish_to_folder


def run_ingest(spark: SparkSession, folder: str, steps=("archive", "rejects", "changes", "log")) -> str:
    """Ingest the whole topic table as a stream into a fresh root; returns the root."""
    root = new_work_dir(spark, "ingest")
    query = start_ingest(stream_topic_table(spark, folder), root, available_now=True, steps=steps)
    query.awaitTermination()
    return root


def ingest_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the device table (starting from device_state); the final table in field-row form."""
    root = run_ingest(spark, folder)
    return table_rows(read_device_table(spark, root, device_state(spark, folder)))


def ingest_device_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the device table and store it as 65 cells per row key."""
    root = run_ingest(spark, folder)
    cells = to_cells(read_device_table(spark, root, device_state(spark, folder)), STORED_FIELDS)
    return write_table(cells, f"{root}/cells")


def archive_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every non-null payload per batch; the archive read back with its batch_id."""
    root = run_ingest(spark, folder, steps=("archive", "log"))
    return read_archive(spark, IngestLayout(root))


def read_topic(spark: SparkSession, folder: str, topics=(DEVICE_TOPIC,)) -> DataFrame:
    """Every record of the subscribed topic with key and value as text, through a streaming query."""
    out = new_work_dir(spark, "topic-read")
    stream = decode_records(subscribed(stream_topic_table(spark, folder), list(topics)))
    query = (stream.writeStream.format("parquet").option("path", f"{out}/data")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def micro_batches(spark: SparkSession, folder: str, interval: str = "60 seconds") -> DataFrame:
    """Run the ingest on a processing-time trigger until the available data is in, then stop.

    Returns the batch log: one row per non-empty batch with its stamp and record count.
    """
    root = new_work_dir(spark, "ingest")
    query = start_ingest(stream_topic_table(spark, folder), root, interval=interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return logged_batches(spark, IngestLayout(root))


def stamp_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The wall-clock stamp (epoch ms) of every ingested batch: one stamp per batch."""
    root = run_ingest(spark, folder, steps=("log",))
    return logged_batches(spark, IngestLayout(root)).select("batch_id", "batch_ms")


def sql_over_batch(spark: SparkSession, folder: str, sql: str | None = None) -> DataFrame:
    """Run SQL over each parsed batch, registered as the view batch_events; results with their batch_id."""
    out = new_work_dir(spark, "batch-sql")
    query = start_sql_over_batches(stream_topic_table(spark, folder), out, sql, available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/results")


def publish_log_files_stream(spark: SparkSession, folder: str, appkey: bool = True, topic: str = DEVICE_TOPIC) -> DataFrame:
    """Publish the lines of log files as they appear, each file once; the published messages read back."""
    out = new_work_dir(spark, "publish-stream")
    files = stream_table(spark, folder, "log_files", LOG_FILE_SCHEMA)
    query = start_publish_to_folder(files, f"{out}/topic", f"{out}/_checkpoint", topic, appkey, available_now=True)
    query.awaitTermination()
    published = spark.read.schema("topic string, key binary, value binary").parquet(f"{out}/topic")
    return published.select("topic", "key", decode_utf8("value").alias("value"))
