"""Tiered retention that downsamples metric history as it ages and eventually expires it."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fleetmeter.errors import JobError
from fleetmeter.functions.periods import DAY_SECONDS, as_utc
from fleetmeter.operators.sizing import repartition_by_keys
from fleetmeter.plans.metrics import SERIES_KEYS

# The provider's retention tiers, formatted as `<period length>:<retention duration>`.
PROVIDER_TIERS = ("1s:3h", "1m:15d", "5m:63d", "1h:455d")

HISTORY_SCHEMA = """
    namespace string, metric_name string, dimension_name string, dimension_value string,
    period_start timestamp, period_seconds int, samples bigint, total double, maximum double"""

_SECONDS_PER_UNIT = {"s": 1, "m": 60, "h": 3_600, "d": DAY_SECONDS}


class RetentionTier(NamedTuple):
    period_seconds: int
    kept_seconds: int


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention tiers, finest first. To allow rollups, each period must divide the next and the last must divide a day."""

    tiers: tuple[RetentionTier, ...]

    def __post_init__(self):
        periods = [tier.period_seconds for tier in self.tiers]
        retentions = [tier.kept_seconds for tier in self.tiers]
        if (
            not periods
            or min(periods) < 1
            or any(coarse % fine for fine, coarse in pairwise([*periods, DAY_SECONDS]))
        ):
            raise JobError(
                "each tier's period must divide that of the next, and the last one a day"
            )
        if retentions != sorted(retentions):
            raise JobError(
                "a coarser tier must be kept at least as long as a finer one"
            )

    @classmethod
    def parse(cls, tiers: Sequence[str] = PROVIDER_TIERS) -> Self:
        """Parse tier specs such as `5m:63d`. Supported units are seconds, minutes, hours and days."""
        return cls(tuple(map(_parse_tier, tiers)))

    def kept_since(self, period_seconds: int, run_time: datetime) -> int:
        """Return this period length's retention cutoff in epoch seconds. A period ages out only once all of it is too old."""
        tier = next(
            (
                tier
                for tier in reversed(self.tiers)
                if tier.period_seconds <= period_seconds
            ),
            None,
        )
        cutoff = (
            int(as_utc(run_time).timestamp()) - tier.kept_seconds if tier else 2**62
        )
        return cutoff - cutoff % period_seconds

    def expired_before(self, run_time: datetime) -> int:
        return self.kept_since(self.tiers[-1].period_seconds, run_time)

    def aged(self, history: DataFrame, run_time: datetime) -> DataFrame:
        """Downsample and expire history as of `run_time`. Never upsamples, so rerunning with an earlier time is a no-op."""
        start = unix_seconds("period_start")
        target_period = coalesce(
            *(
                when(start >= self.kept_since(period, run_time), period)
                for period, _ in self.tiers
            )
        )
        retained = history.filter(target_period.isNotNull()).withColumn(
            "period_seconds", greatest("period_seconds", target_period)
        )
        return combined(
            retained.withColumn(
                "period_start", timestamp_seconds(start - pmod(start, "period_seconds"))
            )
        )


def combined(history: DataFrame) -> DataFrame:
    """Aggregate to one row per series and period. The input is counted first, so it should be cheap to read."""
    group_keys = (*SERIES_KEYS, "period_start", "period_seconds")
    return (
        repartition_by_keys(history, *group_keys)
        .groupBy(*group_keys)
        .agg(
            expr("sum(samples) AS samples"),
            expr("sum(total) AS total"),
            expr("max(maximum) AS maximum"),
        )
    )


def to_history_rows(points: DataFrame) -> DataFrame:
    """Convert each non-null sample to a history row with a one-second period."""
    stat_exprs = ("1L AS samples", "metric_value AS total", "metric_value AS maximum")
    samples = points.filter("metric_value IS NOT NULL")
    return samples.selectExpr(
        *SERIES_KEYS, "ts AS period_start", "1 AS period_seconds", *stat_exprs
    )


def with_averages(history: DataFrame) -> DataFrame:
    """Return each stored period's sample count, average and maximum for reporting."""
    stat_exprs = ("samples", "total / samples AS average", "maximum")
    return history.selectExpr(
        *SERIES_KEYS, "period_start", "period_seconds", *stat_exprs
    )


def _parse_tier(text: str) -> RetentionTier:
    if not (match := re.fullmatch(r"([0-9]+)([smhd]):([0-9]+)([smhd])", text)):
        raise JobError(
            f"{text} is no tier; write a period and how long it is kept, as in 5m:63d"
        )
    return RetentionTier(
        int(match[1]) * _SECONDS_PER_UNIT[match[2]],
        int(match[3]) * _SECONDS_PER_UNIT[match[4]],
    )
