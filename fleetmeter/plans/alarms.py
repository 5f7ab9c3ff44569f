"""Alarms that fire when a metric exceeds a threshold for several consecutive periods."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lit, struct, when

from fleetmeter.errors import JobError
from fleetmeter.functions.periods import to_period_index, period_start_time
from fleetmeter.operators.sizing import repartition_by_keys
from fleetmeter.operators.streaks import is_streak_end, streak_id
from fleetmeter.plans.metrics import (
    INSTANCE_DIMENSION,
    MEMORY_UTILIZATION,
    SERIES_KEYS,
    TERMINATING_CAPACITY,
    Metric,
)

_STATISTIC_EXPRESSIONS = {"average": "total / samples", "maximum": "highest"}
_RULE_FIELDS = ("period_seconds", "periods", "statistic", "threshold")


@dataclass(frozen=True)
class Alarm:
    """A metric alarm. A period breaches if its statistic exceeds the threshold; periods without samples never do."""

    metric: Metric
    statistic: Literal["average", "maximum"]
    threshold: float
    period_seconds: int
    periods: int = 2

    def __post_init__(self):
        if self.statistic not in _STATISTIC_EXPRESSIONS:
            raise JobError(
                f"an alarm watches the {' or the '.join(_STATISTIC_EXPRESSIONS)}, not the {self.statistic}"
            )
        if self.period_seconds < 1 or self.periods < 1:
            raise JobError("an alarm needs at least one period of at least a second")

    def watch(self, name: str) -> Column:
        """Return the rule as a struct with `alarm` set to `name` for this metric's samples, or null for other rows."""
        fields = (lit(getattr(self, field)).alias(field) for field in _RULE_FIELDS)
        return when(self.metric.selects(), struct(lit(name).alias("alarm"), *fields))

    def sample_totals(self, datapoints: DataFrame) -> DataFrame:
        """Convert each sample to a partial aggregate with the same schema as `period_totals`."""
        samples = self.metric.samples(datapoints).withColumn(
            "period", to_period_index(col("ts"), self.period_seconds)
        )
        return samples.selectExpr(
            self.metric.key,
            "period",
            "1L AS samples",
            "value AS total",
            "value AS highest",
        )

    def period_totals(self, totals: DataFrame) -> DataFrame:
        """Merge partial aggregates by key and period."""
        return totals.groupBy(self.metric.key, "period").agg(
            expr("sum(samples) AS samples"),
            expr("sum(total) AS total"),
            expr("max(highest) AS highest"),
        )

    def breaches(self, period_totals: DataFrame) -> DataFrame:
        """Return the breaching periods, with the statistic as `level`."""
        levels = period_totals.selectExpr(
            self.metric.key,
            "period",
            f"{_STATISTIC_EXPRESSIONS[self.statistic]} AS level",
        )
        return levels.filter(col("level") > self.threshold)

    def evaluate(self, datapoints: DataFrame) -> DataFrame:
        """Return each period that ends in alarm, with its statistic and the previous period's if it also breached."""
        key = self.metric.key
        flagged = self.breaches(
            self.period_totals(self.sample_totals(datapoints))
        ).withColumns(
            {
                "alarming": is_streak_end([key], "period", self.periods),
                "previous": lag("level").over(
                    Window.partitionBy(key).orderBy("period")
                ),
                "follows_breach": is_streak_end([key], "period", 2),
                "period_start": period_start_time(col("period"), self.period_seconds),
            }
        )
        return flagged.filter("alarming").selectExpr(
            key,
            "period_start",
            f"level AS {self.statistic}",
            f"if(follows_breach, previous, NULL) AS previous_{self.statistic}",
        )

    def breach_spans(self, period_totals: DataFrame) -> DataFrame:
        """Convert each breaching period to a span from `first` to `last`, with its level as `worst`."""
        return self.breaches(period_totals).selectExpr(
            self.metric.key, "period AS first", "period AS last", "level AS worst"
        )

    def episodes(self, spans: DataFrame, time_bucket: Column) -> DataFrame:
        """Merge contiguous spans into one row per alarm episode.

        `time_bucket` assigns each span to a bucket, such as its day. An episode's `spans` array has one
        entry per bucket. These entries can be passed back in to extend or truncate an episode
        incrementally, without rereading the samples from earlier buckets.
        """
        key = self.metric.key
        seconds = self.period_seconds
        streaks = spans.withColumn("streak", streak_id([key], "first", "last"))
        span_aggs = (
            expr("min(first) AS first"),
            expr("max(last) AS last"),
            expr("max(worst) AS worst"),
        )
        bucket_spans = streaks.groupBy(key, "streak", time_bucket).agg(*span_aggs)
        merged_spans = bucket_spans.groupBy(key, "streak").agg(
            *span_aggs,
            expr("sort_array(collect_list(struct(first, last, worst))) AS spans"),
        )
        return merged_spans.filter(f"last - first + 1 >= {self.periods}").selectExpr(
            key,
            f"timestamp_seconds((first + {self.periods}) * {seconds}) AS alarm_at",
            f"timestamp_seconds((last + 1) * {seconds}) AS last_breach_end",
            "last - first + 1 AS periods",
            f"worst AS worst_{self.statistic}",
            "spans",
        )


HIGH_MEMORY_ALARM = Alarm(
    MEMORY_UTILIZATION, "average", threshold=80, period_seconds=300
)
TERMINATING_CAPACITY_ALARM = Alarm(
    TERMINATING_CAPACITY, "maximum", threshold=0, period_seconds=60
)
STANDARD_ALARMS = {
    "memory": HIGH_MEMORY_ALARM,
    "scaling_group": TERMINATING_CAPACITY_ALARM,
}


def build_alarm(
    namespace: str,
    metric: str,
    statistic: str,
    threshold: float,
    period_seconds: int,
    periods: int = Alarm.periods,
    dimension: str = INSTANCE_DIMENSION,
) -> Alarm:
    """Build an alarm from user-supplied settings."""
    alarm_metric = Metric(namespace, metric, dimension, key="dimension_value")
    return Alarm(
        alarm_metric,
        statistic.lower(),
        float(threshold),
        int(period_seconds),
        int(periods),
    )


def flag_alarms(datapoints: DataFrame, alarms: Sequence[Alarm]) -> DataFrame:
    """Flag each datapoint with whether any alarm on its series and statistic is active in its period."""
    row_count = datapoints.count()

    def get_alarm_periods(alarm: Alarm) -> DataFrame:
        metric = alarm.metric
        statistic = alarm.statistic.title()
        metric_points = datapoints.filter(
            metric.selects() & (col("statistic") == statistic)
        )
        periods = alarm.evaluate(
            repartition_by_keys(metric_points, "dimension_value", rows=row_count)
        )
        metric_literals = map(lit, (metric.namespace, metric.name, metric.dimension))
        return periods.select(
            *metric_literals, metric.key, "period_start", lit(statistic), lit(True)
        )

    join_keys = [*SERIES_KEYS, "period_start", "statistic"]
    alarm_periods = reduce(
        lambda acc, df: acc.union(df), map(get_alarm_periods, alarms)
    ).toDF(*join_keys, "in_alarm")
    points = repartition_by_keys(
        datapoints.withColumnRenamed("ts", "period_start"), *join_keys, rows=row_count
    )
    flagged = points.join(
        repartition_by_keys(alarm_periods, *join_keys, rows=row_count).distinct(),
        join_keys,
        "left",
    )
    return flagged.selectExpr(
        *join_keys, "metric_value", "in_alarm IS TRUE AS in_alarm"
    )
