"""UTC date and time expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS
MICROS_PER_SECOND = 1_000_000


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in integer microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
