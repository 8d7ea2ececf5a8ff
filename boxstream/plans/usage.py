"""Reports on the use of devices and titles, on sessions and on app versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxstream.operators import sessions, usage, versions
from boxstream.plans.devices import device_state
from boxstream.plans.topic import accepted


def daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Events, active devices, new devices and playing time of each day."""
    return usage.daily_usage(accepted(spark, folder), device_state(spark, folder))


def title_viewing(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, devices and playing time of each title."""
    return usage.title_viewing(accepted(spark, folder))


def peak_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The most sessions open at the same time in each hour, to size servers by."""
    return sessions.peak_sessions(accepted(spark, folder))


def app_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The app versions of each device and when it ran them, to trace faults to releases."""
    return versions.version_periods(accepted(spark, folder), device_state(spark, folder))
