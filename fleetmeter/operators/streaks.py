"""Detect streaks of consecutive periods (gaps and islands).

The input is already aggregated to one row per key and period, so each key's row count is bounded by
the number of periods, regardless of sample volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag


def is_streak_end(keys: Sequence[str], period_col: str, length: int) -> Column:
    """Check whether the key also has a row for each of the `length - 1` immediately preceding periods."""
    lagged_period = lag(period_col, length - 1).over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    return lagged_period == col(period_col) - (length - 1)


def streak_id(keys: Sequence[str], first_col: str, last_col: str) -> Column:
    """Return an ID for each run of contiguous period spans within a key. Spans must not overlap."""
    cumulative_periods = F.sum(col(last_col) - col(first_col) + 1).over(
        Window.partitionBy(*keys).orderBy(first_col)
    )
    return col(last_col) - cumulative_periods
