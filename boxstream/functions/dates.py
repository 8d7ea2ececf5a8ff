"""Calendar dates of points in time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3_600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def start_of(micros: Column, length: int) -> Column:
    """The start of the UTC second, hour or day, `length` long, that holds a time in epoch microseconds."""
    return micros - F.pmod(micros, F.lit(length))


def utc_date(moment: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(F.col(moment) if isinstance(moment, str) else moment)
    return F.date_from_unix_date((start_of(micros, DAY_MICROS) / DAY_MICROS).cast("int"))
