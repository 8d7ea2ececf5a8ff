"""Streaming publish: new log files under a folder, line by line, to the device topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxstream.operators.logs import log_lines
from boxstream.sinks.topic import as_messages


def log_messages(files: DataFrame, topic: str, appkey: bool = True) -> DataFrame:
    """Messages for every line of every readable file of a (streaming or batch) file listing."""
    return as_messages(log_lines(files, skip_unreadable=True), topic, appkey=appkey)


def start_publish_to_folder(
    files: DataFrame,
    target: str,
    checkpoint: str,
    topic: str,
    appkey: bool = True,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Publish each new file's lines once into a folder-backed topic.

    The file source remembers which files it has seen in the checkpoint and
    the file sink commits each batch exactly once, so a restart neither
    republishes a file nor loses one.
    """
    messages = log_messages(files, topic, appkey).select(
        "topic", "key", F.col("value").cast("binary").alias("value")
    )
    writer = messages.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
