"""Arithmetic on timezone-naive log timestamps.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert a ``timestamp_ntz`` using the session
time zone, which shifts timestamps that fall in a daylight saving gap. Jobs therefore use wall-clock
microseconds, where every day has 24 hours.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def log_micros() -> Column:
    """Return ``log_datetime`` as epoch microseconds."""
    return to_micros(F.col("log_datetime"))


def period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp; negative before 1970."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def micros_to_seconds(duration: Column) -> Column:
    """Convert a duration from microseconds to seconds, rounding down."""
    return period_index(duration, SECOND)


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))
