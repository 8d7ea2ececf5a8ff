"""The message topic: Kafka reads, decoded records and stored consumer positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstream.functions.text import decode_utf8

# Columns of a positions table; the first three name a position.
POSITION_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "committed_at"]


def read_topic(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to topics with Spark's Kafka source.

    Without a checkpoint the stream starts at the latest offset, like a new
    consumer group; with the query's checkpointLocation it resumes from the
    offsets of the last committed batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def subscribed(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Only records of the subscribed topics."""
    return records.where(F.col("topic").isin(list(topics)))


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (null stays null, bad bytes become U+FFFD); other columns unchanged."""
    return records.select(
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "topic", "partition", "offset", "timestamp", "timestampType",
    )


def after_committed(records: DataFrame, positions: DataFrame, group_id: str) -> DataFrame:
    """Records at or past the group's stored position for their (topic, partition).

    A partition with no stored position contributes nothing: a reader
    without a position starts at the latest offset, which positions_after() stores. The positions table
    holds one row per (group, topic, partition), so after the group filter it
    has at most one row per topic partition; Spark broadcasts it by its
    measured size, and the big side is never shuffled for this join.
    """
    mine = positions.where(F.col("group_id") == group_id).select(
        F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "committed_offset"
    ).dropDuplicates(["_topic", "_partition"])
    cond = (
        (records["topic"] == mine["_topic"])
        & (records["partition"] == mine["_partition"])
        & (records["offset"] >= mine["committed_offset"])
    )
    return records.join(mine, cond, "inner").drop("_topic", "_partition", "committed_offset")


def positions_after(positions: DataFrame, records: DataFrame, group_id: str) -> DataFrame:
    """The positions table after the group has read all `records` of the topic.

    The group's position in every partition becomes the next offset to read: one
    past the largest, whatever the record holds. Positions never move back. A
    partition that had none starts at its end, so later runs read it from there.
    Other groups keep their positions.

    Result: the columns of a positions table and `records`, the distinct offsets
    that this run read.
    """
    stored = positions.select(*POSITION_COLUMNS).dropDuplicates(POSITION_COLUMNS[:3])
    partitions = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    new = after_committed(records, stored, group_id).select("topic", "partition", "offset").distinct()
    read = new.groupBy("topic", "partition").agg(F.count("*").alias("records"))
    mine = stored.where(F.col("group_id") == group_id).join(partitions, ["topic", "partition"], "full").join(read, ["topic", "partition"], "left")
    moved = mine.select(
        F.lit(group_id).alias("group_id"), "topic", "partition",
        F.greatest("committed_offset", "_end").alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
        F.coalesce("records", F.lit(0)).alias("records"),
    )
    return moved.unionByName(stored.where(F.col("group_id") != group_id).withColumn("records", F.lit(0).cast("long")))


def kafka_offsets_option(positions: DataFrame, group_id: str) -> str:
    """The startingOffsets JSON for Spark's Kafka source from a group's stored positions.

    The positions table has one row per topic partition, so the option is
    built from a handful of rows on the driver.
    """
    import json

    rows = positions.where(F.col("group_id") == group_id).select("topic", "partition", "committed_offset").collect()
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["committed_offset"])
    return json.dumps(spec)
