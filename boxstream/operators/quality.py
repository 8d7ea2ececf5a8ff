"""Data-quality views over topic events: statuses, key collisions, repeats, late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstream.functions.text import is_blank
from boxstream.operators.devices import ARRIVAL_ORDER
from boxstream.operators.events import EVENT_ID, RECORD_ID, STATUSES


def event_statuses(classified: DataFrame) -> DataFrame:
    """One row per event: order columns and status. Copies of a record count once.

    Only the narrow columns are shuffled to drop copies, never the payload.
    Copies are equal in every column, so a plain distinct (a hash
    aggregation on all columns) drops them.
    """
    narrow = classified.select(*EVENT_ID, "timestamp", "status").distinct()
    return narrow.select("partition", "offset", "element", "timestamp", "status")


def status_counts(spark: SparkSession, classified: DataFrame) -> DataFrame:
    """Events per status, all six statuses present even at zero. Copies count once, array elements each.

    Copies are dropped on the event position, which spreads evenly over
    tasks; the count per status then needs only one partial row per status
    and task. (A distinct count grouped by status would send every position
    of the dominant status 'ok' to a single task.)
    """
    distinct = classified.select(*EVENT_ID, "status").distinct()
    counts = distinct.groupBy("status").agg(F.count(F.lit(1)).alias("events"))
    # The six statuses are a fixed list, so this side is bounded.
    all_statuses = spark.createDataFrame([(s, i) for i, s in enumerate(STATUSES)], "status string, _pos int")
    joined = F.broadcast(all_statuses).join(counts, "status", "left")
    return joined.select("status", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def key_collisions(accepted: DataFrame) -> DataFrame:
    """Row keys formed by more than one distinct (uuid, androidId) pair, with the number of pairs.

    A single distinct aggregate shuffles once, by row_key, after a map-side
    pass has already reduced every task to its distinct (key, pair) rows.
    """
    pairs = accepted.groupBy("row_key").agg(F.count_distinct("uuid", "androidId").alias("pairs"))
    return pairs.where(F.col("pairs") > 1)


def device_counts(accepted: DataFrame) -> DataFrame:
    """One row: distinct row keys, and accepted events with copies counted once."""
    return accepted.agg(
        F.count_distinct("row_key").alias("devices"),
        F.count_distinct(*EVENT_ID).alias("events"),
    )


def approx_device_count(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: an estimate of distinct row keys (HyperLogLog++), standard error `rsd`.

    Each task builds a fixed-size sketch and only sketches are merged, so the
    cost does not grow with the number of keys and repeats cannot inflate it.
    """
    return accepted.agg(F.approx_count_distinct("row_key", rsd).cast("double").alias("devices_estimate"))


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payload texts held by two or more records (distinct positions), with the count and first timestamp.

    Step one groups 8-byte hashes of the payloads, never the payloads, to
    find candidate repeats; step two joins only candidates back and groups
    them by exact text, so a hash collision cannot produce a false row. The
    candidate side is small when repeats are rare, and Spark then
    broadcasts it by its measured size instead of shuffling all payloads.

    Both steps count in two levels: copies are dropped on (group, record
    position), which spreads evenly, and the per-group count then takes one
    partial row per task, so a payload repeated millions of times never
    lands whole in one task.
    """
    texts = records.where(F.col("value").isNotNull() & ~is_blank("value"))
    hashed = texts.withColumn("_h", F.xxhash64("value"))
    candidates = (
        hashed.select("_h", *RECORD_ID).dropDuplicates(["_h", *RECORD_ID])
        .groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_h")
    )
    repeats = hashed.join(candidates, "_h", "left_semi")
    per_record = repeats.groupBy("value", *RECORD_ID).agg(F.min("timestamp").alias("_ts"))
    grouped = per_record.groupBy("value").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("_ts").alias("first_timestamp"),
    )
    return grouped.where(F.col("records") >= 2)


def late_winners(accepted: DataFrame) -> DataFrame:
    """Row keys whose last-arrived event has an older `time` than another accepted event of the key.

    One aggregation per key: the maximum of a struct ordered by arrival picks
    the arrival winner, alongside the largest time, with map-side partial
    aggregation so a busy device is reduced in every task before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("time"))
    per_key = accepted.groupBy("row_key").agg(F.max(order).alias("_w"), F.max("time").alias("max_time"))
    return per_key.where(F.col("_w.time") < F.col("max_time")).select(
        "row_key",
        F.col("_w.time").alias("winner_time"),
        "max_time",
        F.col("_w.partition").alias("winner_partition"),
        F.col("_w.offset").alias("winner_offset"),
    )


def upsert_effects(state: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per row key of the merged table: inserted, replaced or kept, and its accepted events (copies once).

    Events are first reduced to distinct (row_key, position) pairs, which
    spread evenly over tasks; counting them per key then takes one partial
    row per key and task, so a busy device never lands whole in one task.
    The current keys are unioned in and grouped once more by row_key.
    """
    events = (
        accepted.select("row_key", *EVENT_ID).dropDuplicates(["row_key", *EVENT_ID])
        .groupBy("row_key").agg(F.count(F.lit(1)).alias("events"))
        .select("row_key", F.lit(0).alias("_in_state"), "events")
    )
    cur = state.select("row_key", F.lit(1).alias("_in_state"), F.lit(0).cast("bigint").alias("events"))
    grouped = cur.unionByName(events).groupBy("row_key").agg(
        F.max("_in_state").alias("_in_state"),
        F.sum("events").alias("events"),
    )
    effect = (
        F.when(F.col("events") == 0, "kept")
        .when(F.col("_in_state") == 1, "replaced")
        .otherwise("inserted")
    )
    return grouped.select("row_key", effect.alias("effect"), F.col("events").cast("bigint"))
