"""Calendar expressions that do not depend on the session time zone.

Times are instants; their calendar day is the UTC day.  ``to_date`` would use
the session time zone, so days and hours are cut from the epoch microseconds
with exact integer arithmetic instead.  All of these stay JVM-side and inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _floor_multiple(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def utc_day(ts: Column) -> Column:
    """Calendar day (DATE) of an instant in UTC; NULL stays NULL."""
    micros = F.unix_micros(ts)
    days = (_floor_multiple(micros, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour (TIMESTAMP)."""
    return F.timestamp_micros(_floor_multiple(F.unix_micros(ts), MICROS_PER_HOUR))


def monday_of(day: Column) -> Column:
    """The Monday on or before a DATE."""
    return F.trunc(day, "week")


def month_of(day: Column) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(day, "month")


def is_monday(day: Column) -> Column:
    """TRUE when a DATE is a Monday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(day) == F.lit(2)
