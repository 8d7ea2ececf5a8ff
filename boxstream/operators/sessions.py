"""How many sessions are open at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstream.functions.dates import HOUR_MICROS, SECOND_MICROS, start_of


def _highest(parts: DataFrame, slot: Column | None) -> DataFrame:
    """Join parts of time into longer ones, or with no slot add up what came before each part.

    A part has its start `at`, the `change` in open sessions by its end and the
    `peak` reached in it, both counted from the number open at its start.
    """
    if slot is not None:
        parts = parts.withColumn("slot", slot)
    window = Window.partitionBy(*["slot"] * (slot is not None)).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("peak", F.col("peak") + F.coalesce(F.sum("change").over(window), F.lit(0)))
    if slot is None:
        return parts
    return parts.groupBy(F.col("slot").alias("at")).agg(
        F.max("peak").alias("peak"), F.sum("change").alias("change"), F.sum("opened").alias("opened"), F.max("reported").alias("reported"))


def peak_sessions(events: DataFrame) -> DataFrame:
    """Per UTC hour with events: hour, opened and peak, the most sessions open at one moment.

    A session is open from its first to its last event's arrival, both included.

    Openings and closings are added up per microsecond, then per second, then per
    hour. So no task holds more than a million moments, 3,600 seconds or one row
    per hour of the topic, however many sessions an hour has.
    """
    at = F.unix_micros("timestamp")
    # The hours of a session are at most those that the topic covers.
    sessions = events.groupBy("session").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.collect_set(start_of(at, HOUR_MICROS)).alias("hours"))
    moments = sessions.selectExpr("""inline(concat(
        array(named_struct('at', first, 'change', 1L, 'opened', 1L, 'reported', false),
              named_struct('at', last + 1, 'change', -1L, 'opened', 0L, 'reported', false)),
        transform(hours, h -> named_struct('at', h, 'change', 0L, 'opened', 0L, 'reported', true))))""")
    moments = moments.groupBy("at").agg(
        F.sum("change").alias("change"), F.sum("change").alias("peak"), F.sum("opened").alias("opened"), F.max("reported").alias("reported"))
    hours = _highest(_highest(moments, start_of(F.col("at"), SECOND_MICROS)), start_of(F.col("at"), HOUR_MICROS))
    return _highest(hours, None).where("reported").select(F.timestamp_micros("at").alias("hour"), "opened", "peak")
