"""Date and time arithmetic that is independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def days_before(day: dt.date, num_days: int) -> dt.date:
    """Subtract ``num_days`` from ``day``, clamping the result to ``date.min``."""
    return dt.date.fromordinal(max(day.toordinal() - num_days, 1))


def date_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def time_literal(value: dt.date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def event_day() -> Column:
    """Return the date part of ``event_date``, which may be a date or a timestamp."""
    return F.col("event_date").cast("date")


def dated_before(day: dt.date) -> Column:
    """Return a predicate for views before ``day``. It is pushed down as a partition or row-group filter."""
    return event_day() < date_literal(day)


def age_in_days(day: dt.date) -> Column:
    """Return a view's age in calendar days: 1 for the day before ``day``, 0 on it, negative after it."""
    return F.datediff(date_literal(day), event_day())


def wall_clock_seconds(wall_clock: Column) -> Column:
    """Convert a wall-clock time to whole seconds since the Unix epoch, ignoring daylight saving time."""
    return (wall_clock.cast("timestamp_ntz") - time_literal(_EPOCH)).cast("bigint")


def to_instant(wall_clock: Column) -> Column:
    """Interpret a wall-clock time as a UTC instant. Watermarks and time windows require instants."""
    return F.timestamp_seconds(wall_clock_seconds(wall_clock))


def to_wall_clock(instant: Column) -> Column:
    """Convert an instant to its UTC wall-clock time. Inverse of ``to_instant``."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), time_literal(_EPOCH))
