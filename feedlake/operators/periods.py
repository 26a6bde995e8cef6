"""Split a table into consecutive periods by arrival time."""

from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import timestamp_ntz_lit


class Period(NamedTuple):
    """A time interval from `start` (exclusive) to `end` (inclusive). None means unbounded."""

    start: datetime | None
    end: datetime | None

    def holds(self, time_column: str) -> Column:
        """Return a predicate that is true when `time_column` falls within the period."""
        is_after_start = (
            F.lit(True)
            if self.start is None
            else F.col(time_column) > timestamp_ntz_lit(self.start)
        )
        return (
            is_after_start
            if self.end is None
            else is_after_start & (F.col(time_column) <= timestamp_ntz_lit(self.end))
        )


def split_into_periods(
    df: DataFrame, time_column: str, num_periods: int
) -> list[Period]:
    """Return up to `num_periods` periods that cover all time and have roughly equal row counts."""
    if num_periods < 2:
        return [Period(None, None)]
    quantiles = [i / num_periods for i in range(1, num_periods)]
    boundaries = (
        df.agg(F.percentile_approx(time_column, quantiles, 100)).first()[0] or []
    )
    return [
        Period(*bounds) for bounds in pairwise([None, *sorted(set(boundaries)), None])
    ]
