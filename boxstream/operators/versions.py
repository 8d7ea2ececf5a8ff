"""Which app version a device ran from when to when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstream.functions.dates import HOUR_MICROS, start_of
from boxstream.operators.devices import ARRIVAL_ORDER
from boxstream.schema import KEY_FIELDS

VERSION = ["verCode", "verName"]

# The row of the device table comes before all events, whatever its timestamp.
_ORDER = ["arrived", *ARRIVAL_ORDER]


def _changes(seen: DataFrame, keys: list[str | Column]) -> DataFrame:
    """The rows whose version differs from the one before, and the first, of each group of `keys`."""
    version = F.struct(*VERSION)
    before = F.lag(version).over(Window.partitionBy(*keys).orderBy(*_ORDER))
    return seen.withColumn("same", version.eqNullSafe(before)).where("NOT same").drop("same")


def version_periods(events: DataFrame, known: DataFrame) -> DataFrame:
    """One row per device and run of sightings with one version, numbered from 1.

    A device is its exact (uuid, androidId) pair. Its row in `known` is its first
    sighting, and events follow in arrival order. valid_to is the start of the
    next period, null for the last. Repeated records change nothing.

    Most events report the version of the event before. These go within each
    hour first, so that a device that sends a third of all events is spread over
    many tasks, and the whole history of a device is short.
    """
    seen = events.select(*KEY_FIELDS, *VERSION, F.lit(True).alias("arrived"), *ARRIVAL_ORDER)
    first = known.select(*KEY_FIELDS, *VERSION, F.lit(False).alias("arrived"), "timestamp")
    seen = seen.unionByName(first, allowMissingColumns=True)
    hourly = _changes(seen, [*KEY_FIELDS, "arrived", start_of(F.unix_micros("timestamp"), HOUR_MICROS)])
    device = Window.partitionBy(*KEY_FIELDS).orderBy(*_ORDER)
    return _changes(hourly, KEY_FIELDS).select(
        *KEY_FIELDS, F.row_number().over(device).cast("bigint").alias("period"), *VERSION,
        F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(device).alias("valid_to"),
    )
