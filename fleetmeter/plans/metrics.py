"""Select metric time series from monitoring samples and compute per-period statistics."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fleetmeter.functions.periods import as_utc, period_start
from fleetmeter.operators.lookup import Lookup

INSTANCE_DIMENSION = "InstanceId"
SERIES_KEYS = ("namespace", "metric_name", "dimension_name", "dimension_value")

# The relative rank error of `percentile_approx` is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


@dataclass(frozen=True)
class Metric:
    """A metric definition. `key` names the output column that identifies the reporting resource."""

    namespace: str
    name: str
    dimension: str = INSTANCE_DIMENSION
    key: str = "instance_id"

    def selects(self) -> Column:
        """Return a predicate that matches non-null samples of this metric."""
        return (
            (col("namespace") == self.namespace)
            & (col("metric_name") == self.name)
            & (col("dimension_name") == self.dimension)
            & expr("metric_value IS NOT NULL")
        )

    def samples(self, points: DataFrame) -> DataFrame:
        """Return this metric's samples with the key, `ts` and `value` columns."""
        return points.filter(self.selects()).selectExpr(
            f"dimension_value AS {self.key}", "ts", "metric_value AS value"
        )


CPU_UTILIZATION = Metric("AWS/EC2", "CPUUtilization")
MEMORY_UTILIZATION = Metric("CWAgent", "mem_used_percent")
TERMINATING_CAPACITY = Metric(
    "AWS/AutoScaling", "GroupTerminatingCapacity", "AutoScalingGroupName", "group_name"
)


def compute_period_statistics(
    points: DataFrame,
    run_time: datetime,
    lookback_minutes: int = 60,
    period_seconds: int = 300,
) -> DataFrame:
    """Compute the sample count, average and maximum per series and period in the lookback window before `run_time`."""
    ts, end = col("ts"), as_utc(run_time)
    recent_points = points.filter(
        (ts >= end - timedelta(minutes=lookback_minutes)) & (ts < end)
    )
    periods = recent_points.filter("metric_value IS NOT NULL").groupBy(
        *SERIES_KEYS, period_start(ts, period_seconds).alias("period_start")
    )
    return periods.agg(
        expr("count(*) AS samples"),
        expr("avg(metric_value) AS average"),
        expr("max(metric_value) AS maximum"),
    )


def compute_cpu_percentiles(
    points: DataFrame, instances: DataFrame, run_time: datetime, lookback_days: int = 5
) -> DataFrame:
    """Compute approximate p50, p95 and p99 CPU utilization per instance type, using mergeable quantile sketches."""
    end = as_utc(run_time)
    samples = CPU_UTILIZATION.samples(points).filter(
        col("ts").between(end - timedelta(days=lookback_days), end)
    )
    enriched_samples = Lookup.measure(
        instances.select("instance_id", "instance_type")
    ).attach(samples, ["instance_id"])
    summaries = enriched_samples.groupBy("instance_type").agg(
        expr("count(*) AS samples"),
        expr("max(value) AS max_cpu_pct"),
        expr(
            f"percentile_approx(value, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY}) AS quantiles"
        ),
    )
    return summaries.selectExpr(
        "instance_type",
        "samples",
        "max_cpu_pct",
        "quantiles[0] AS p50",
        "quantiles[1] AS p95",
        "quantiles[2] AS p99",
    )
