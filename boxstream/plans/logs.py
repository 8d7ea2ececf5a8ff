"""Jobs over collector log files (log_files: a recursive binary listing of a log tree)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxstream.functions.text import decode_utf8
from boxstream.operators.devices import field_rows, merge_device_table
from boxstream.operators.events import accepted_events, classify_events
from boxstream.operators.logs import log_lines
from boxstream.plans.devices import device_state
from boxstream.schema import STORED_FIELDS
from boxstream.session import new_work_dir
from boxstream.sinks.topic import as_messages, publish_to_folder
from boxstream.sources.tables import read_table

LOG_FILES = "log_files"
DEVICE_TOPIC = "device_events"


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_FILES)


def scan_log_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every visible log file; compressed data that breaks off fails the job."""
    return log_lines(log_files(spark, folder), skip_unreadable=False)


def scan_skip_unreadable(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every readable log file; undecodable files are logged and skipped."""
    return log_lines(log_files(spark, folder), skip_unreadable=True)


def publish_log_files(
    spark: SparkSession,
    folder: str,
    appkey: bool = True,
    topic: str = DEVICE_TOPIC,
    target: str | None = None,
) -> DataFrame:
    """Publish every line of every readable log file as one keyless message.

    Messages go to a folder-backed topic (`target`, or a fresh folder under
    the work root); the result reads back what was published, decoded.
    A run with no messages still creates the topic folder.
    """
    messages = as_messages(log_lines(log_files(spark, folder), skip_unreadable=True), topic, appkey=appkey)
    path = target or new_work_dir(spark, "published")
    publish_to_folder(messages, path)
    published = spark.read.parquet(path)
    return published.select("topic", "key", decode_utf8("value").alias("value"))


def end_to_end_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines published, validated and merged by row key into device_state.

    Arrival order is path (UTF-8 byte order), then line number, then array
    element; every line is newer than the current table.
    """
    lines = log_lines(log_files(spark, folder), skip_unreadable=True)
    events = accepted_events(classify_events(lines.withColumnRenamed("line", "value")))
    merged = merge_device_table(device_state(spark, folder), events,
                                order=["path", "line_no", "element"], keep=[])
    return field_rows(merged, ["row_key"], STORED_FIELDS)
