"""Publishing lines as messages to the device topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(lines: DataFrame, topic: str, text: str = "line", appkey: bool = True) -> DataFrame:
    """One keyless message per line: topic, key null, value the line unchanged.

    When the publisher's app key is not valid nothing is published.
    """
    messages = lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                            F.col(text).alias("value"))
    return messages if appkey else messages.where(F.lit(False))


def publish_to_kafka(messages: DataFrame, brokers: str) -> None:
    """Write messages with Spark's Kafka sink; each task flushes its producer before it ends."""
    (messages.select("topic", "key", F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", brokers).save())


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Append messages to a folder-backed topic (Parquet), the file form of the Kafka sink."""
    (messages.select("topic", "key", F.col("value").cast("binary").alias("value"))
     .write.mode("append").parquet(folder))


def stream_to_kafka(messages: DataFrame, brokers: str, checkpoint: str):
    """Start a streaming Kafka sink; the checkpoint keeps progress so a restart does not republish."""
    return (messages.select("topic", "key", F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
            .option("checkpointLocation", checkpoint).start())
