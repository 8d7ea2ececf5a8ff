"""How much devices and titles are used, from accepted events with their row keys.

A producer that sends an event again gives it a new position in the topic.
Events equal in all declared fields are therefore one event here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstream.functions.dates import utc_date
from boxstream.operators.devices import ARRIVAL_ORDER
from boxstream.schema import EVENT_FIELD_NAMES

PLAY = "play"

_PLAY_MS = "decimal(38,0)"


def event_digest() -> Column:
    """Equal for events that are equal in every field, and short, so that events need not be shuffled whole."""
    return F.sha2(F.to_json(F.struct(*EVENT_FIELD_NAMES)), 256).alias("event_digest")


def daily_usage(events: DataFrame, known: DataFrame) -> DataFrame:
    """Use per UTC day of arrival: day, events, devices, new_devices and play_ms.

    An event belongs to the day on which it first arrived; the device's own clock
    plays no part. A device is new on its first day unless `known` has its
    row_key. play_ms sums the duration of play events.
    """
    once = events.groupBy(event_digest(), "row_key", "eventType", "duration").agg(F.min("timestamp").alias("first"))
    played = F.when(F.col("eventType") == PLAY, F.col("duration")).cast("decimal(20,0)")
    per_device = once.groupBy("row_key", utc_date("first").alias("day")).agg(F.count("*").alias("events"), F.sum(played).alias("play_ms"))
    first_day = F.min("day").over(Window.partitionBy("row_key"))
    per_device = per_device.withColumn("first_day", first_day).join(known.select("row_key", F.lit(True).alias("known")), "row_key", "left")
    return per_device.groupBy("day").agg(
        F.sum("events").alias("events"), F.count("*").alias("devices"),
        F.count(F.when(F.col("known").isNull() & (F.col("day") == F.col("first_day")), 1)).alias("new_devices"),
        F.coalesce(F.sum("play_ms"), F.lit(0)).cast(_PLAY_MS).alias("play_ms"),
    )


def title_viewing(events: DataFrame) -> DataFrame:
    """Plays per title: cid, name, plays, devices and play_ms.

    The name is that of the title's last play event to arrive. Events are
    counted per device first, so a title that everyone watches is no large group.
    """
    last = F.max(F.struct(*ARRIVAL_ORDER, "name")).alias("last")
    plays = events.where(F.col("eventType") == PLAY)
    once = plays.groupBy(event_digest(), "cid", "row_key", "duration").agg(last)
    newest = F.max("last").alias("last")
    per_device = once.groupBy("cid", "row_key").agg(F.count("*").alias("plays"), F.sum(F.col("duration").cast("decimal(20,0)")).alias("play_ms"), newest)
    per_title = per_device.groupBy("cid").agg(F.sum("plays").alias("plays"), F.count("*").alias("devices"), F.sum("play_ms").alias("play_ms"), newest)
    return per_title.select("cid", "last.name", "plays", "devices", F.col("play_ms").cast(_PLAY_MS).alias("play_ms"))
