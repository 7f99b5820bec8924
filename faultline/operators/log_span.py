"""The time range covered by the silver logs. Its end serves as "now", so results are reproducible."""

import datetime
from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import to_micros
from faultline.functions.readings import log_date

# Logging gaps longer than this are treated as unobserved time. A clock reset to the year 2000 is the
# usual cause: the years between such a row and the next must not count as failure-free.
MAX_GAP_DAYS = 30

_SENTINEL_DATE = datetime.date(1970, 1, 1)


@dataclass(frozen=True)
class LogSpan:
    """The start and end dates of the fleet's active logging periods, in chronological order."""

    stretches: tuple[tuple[datetime.date, datetime.date], ...]

    @classmethod
    def of(cls, logs: DataFrame) -> "LogSpan":
        """Compute the span of ``logs``, falling back to a single sentinel date if no row has a date."""
        days = sorted(
            day for (day,) in logs.select(log_date()).dropna().distinct().collect()
        ) or [_SENTINEL_DATE]
        gaps = [
            pair for pair in pairwise(days) if (pair[1] - pair[0]).days > MAX_GAP_DAYS
        ]
        boundaries = [days[0], *chain(*gaps), days[-1]]
        return cls(tuple(zip(boundaries[::2], boundaries[1::2], strict=True)))

    @property
    def last(self) -> datetime.date:
        """The last log date."""
        return self.stretches[-1][1]

    def start_of_last(self, days: int) -> datetime.date:
        """Return the start of the window of ``days`` calendar days that ends on the last log date."""
        return self.last - datetime.timedelta(days=days - 1)

    def without_silences(self, timestamp: Column) -> Column:
        """Shift a timestamp forward to close logging gaps, so each period ends the day before the next starts."""
        adjacent_periods = pairwise(self.stretches)
        gap_days = [
            F.when(timestamp.cast("date") <= end, (start - end).days - 1)
            for (_, end), (start, _) in adjacent_periods
        ]
        return timestamp + F.make_dt_interval(
            sum(map(F.zeroifnull, gap_days), F.lit(0))
        )


def latest_log_time(logs: DataFrame) -> Column:
    """Return the latest log timestamp in microseconds as a scalar subquery."""
    return logs.agg(to_micros(F.max("log_datetime"))).scalar()
