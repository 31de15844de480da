"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

Spark's `date_trunc`, `timestampdiff` and `unix_micros` use the session time zone, which shifts
values around daylight saving transitions. These functions do not depend on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, trunc

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def timestamp(text: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO string."""
    return lit(text).cast("timestamp_ntz")


def microseconds(micros: Column) -> Column:
    """Convert a number of microseconds to an interval."""
    return lit(timedelta(microseconds=1)) * micros


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return timestamp("1970-01-01") + microseconds(micros)


def age(ts: Column) -> Column:
    """Return a sort key whose ascending order is the descending order of `ts`."""
    return timestamp("1970-01-01") - ts


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def hour_start(ts: Column) -> Column:
    """Truncate `ts` to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + lit(timedelta(hours=1)) * hour(ts)


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before `ts`."""
    return trunc(ts.cast("date"), "week")


def month_start(ts: Column) -> Column:
    """Return the date of the first day of the month containing `ts`."""
    return trunc(ts.cast("date"), "month")
