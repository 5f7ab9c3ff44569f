"""Detect idle instances from CPU utilization.

A window is idle if no CPU sample in it exceeds a threshold and every half-hour slot has a sample,
so that an instance that merely stopped reporting is not mistaken for an idle one.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    floor,
    lit,
    unix_micros,
    when,
)

from fleetmeter.errors import JobError
from fleetmeter.functions.pairs import tag_value
from fleetmeter.functions.periods import HALF_HOUR_SECONDS, as_utc, to_period_index
from fleetmeter.plans.inventory import AUTOSTOP_TAG, with_region_and_name
from fleetmeter.plans.metrics import CPU_UTILIZATION


@dataclass(frozen=True)
class IdleRule:
    """The window length and maximum CPU utilization percentage that define an idle instance."""

    window_minutes: int = 120
    cpu_threshold: float = 2.0

    def __post_init__(self) -> None:
        if self.window_minutes <= 0 or self.window_minutes % 30:
            raise JobError("the idle window must be a positive multiple of 30 minutes")

    @property
    def slots(self) -> int:
        """The number of half-hour slots in a window."""
        return self.window_minutes // 30

    def idle_instances(
        self, instances: DataFrame, points: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Return running instances idle for the window ending at `run_time`, with a `stop` or `notify` action."""
        ts, end = col("ts"), as_utc(run_time)
        start = end - timedelta(minutes=self.window_minutes)
        samples = CPU_UTILIZATION.samples(points).filter((ts >= start) & (ts < end))
        slot = floor(
            (unix_micros(ts) - unix_micros(lit(start))) / (HALF_HOUR_SECONDS * 10**6)
        )
        usage = samples.groupBy("instance_id").agg(
            count_distinct(slot).alias("slots"), expr("max(value) AS max_cpu_pct")
        )
        running_instances = with_region_and_name(instances.filter("state = 'running'"))
        action = when(tag_value(col("tags"), AUTOSTOP_TAG) == "true", "stop").otherwise(
            "notify"
        )
        return (
            running_instances.withColumn("action", action)
            .join(self._idle(usage), "instance_id")
            .select(
                "instance_id",
                "instance_type",
                "region",
                "name",
                "max_cpu_pct",
                "action",
            )
        )

    def idle_windows(self, slot_usage: DataFrame) -> DataFrame:
        """Return all idle windows starting on a half-hour boundary, given the output of `half_hour_usage`."""
        window = f"(PARTITION BY instance_id ORDER BY slot RANGE BETWEEN CURRENT ROW AND {self.slots - 1} FOLLOWING)"
        usage = slot_usage.selectExpr(
            "instance_id",
            f"timestamp_seconds(slot * {HALF_HOUR_SECONDS}) AS window_start",
            f"sum(samples) OVER {window} AS samples",
            f"max(max_cpu_pct) OVER {window} AS max_cpu_pct",
            f"count(*) OVER {window} AS slots",
        )
        return self._idle(usage)

    def _idle(self, usage: DataFrame) -> DataFrame:
        return usage.filter(
            (col("slots") == self.slots) & (col("max_cpu_pct") <= self.cpu_threshold)
        ).drop("slots")


def to_half_hour_usage(points: DataFrame) -> DataFrame:
    """Project each CPU sample onto the half-hour usage schema, without aggregating."""
    samples = CPU_UTILIZATION.samples(points).withColumn(
        "slot", to_period_index(col("ts"), HALF_HOUR_SECONDS)
    )
    return samples.selectExpr(
        "instance_id", "slot", "1L AS samples", "value AS max_cpu_pct"
    )


def half_hour_usage(samples: DataFrame) -> DataFrame:
    """Aggregate sample counts and peak CPU utilization by instance and half-hour slot."""
    return samples.groupBy("instance_id", "slot").agg(
        expr("sum(samples) AS samples"), expr("max(max_cpu_pct) AS max_cpu_pct")
    )
