"""Jobs that store, downsample and expire metric history to limit storage costs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmeter.errors import MissingSourceError
from fleetmeter.functions.periods import DAY_SECONDS, to_period_index
from fleetmeter.plans.retention import (
    HISTORY_SCHEMA,
    PROVIDER_TIERS,
    RetentionPolicy,
    to_history_rows,
    combined,
    with_averages,
)
from fleetmeter.sinks.stored_table import BatchId, StoredTable
from fleetmeter.sources.tables import read_table

# Each partition holds one day at one period length. Its ID is day * radix + period_seconds.
_WINDOW_LENGTH_RADIX = DAY_SECONDS + 1


class MetricHistory:
    """Metric history table at `folder`. Each operation commits one atomic version, so it is safe to retry or resume."""

    def __init__(self, spark: SparkSession, folder: str, retention: RetentionPolicy):
        partition_expr = to_period_index(
            col("period_start"), DAY_SECONDS
        ) * _WINDOW_LENGTH_RADIX + col("period_seconds")
        self.table = StoredTable(spark, folder, HISTORY_SCHEMA, partition_expr)
        self.retention = retention

    def add(self, points: DataFrame, run_time: datetime, delivery: int) -> None:
        """Merge samples into the retention tier for their age. Each delivery number is applied once, in any order."""
        downsampled = self.retention.aged(to_history_rows(points), run_time)
        batch_id = BatchId(0, f"delivery-{delivery}")
        # Downsampled rows are already unique per series and period, so skip re-aggregation if the table is empty.
        self.table.merge(
            downsampled,
            combined if self.table.partitions() else lambda df: df,
            batch_id,
        )

    def age(self, run_time: datetime) -> None:
        """Downsample rows that have aged out of their tier. Only affected days that have not expired are read."""
        partitions = {
            partition: divmod(partition, _WINDOW_LENGTH_RADIX)
            for partition in self.table.partitions()
        }
        stale_days = {
            day
            for day, period in partitions.values()
            if day * DAY_SECONDS < self.retention.kept_since(period, run_time)
        }
        if stale_partitions := {
            partition: day
            for partition, (day, _) in partitions.items()
            if day in stale_days
        }:
            cutoff_day = self.retention.expired_before(run_time) // DAY_SECONDS
            retained_df = self.table.read(
                partition
                for partition, day in stale_partitions.items()
                if day >= cutoff_day
            )
            self.table.replace(
                stale_partitions, self.retention.aged(retained_df, run_time)
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the current history, unaffected by later writes to the table."""
        return with_averages(self.table.read())


def add_metric_history(
    spark: SparkSession,
    metrics: str,
    history: str,
    run_time: datetime,
    delivery: int,
    tiers: Sequence[str] = PROVIDER_TIERS,
) -> DataFrame:
    """Merge a numbered delivery of samples into the metric history, assigning each to a retention tier by age."""
    metric_history = MetricHistory(spark, history, RetentionPolicy.parse(tiers))
    metric_history.add(read_table(spark, metrics, "metric_points"), run_time, delivery)
    return metric_history.read()


def compact_metric_history(
    spark: SparkSession,
    history: str,
    run_time: datetime,
    tiers: Sequence[str] = PROVIDER_TIERS,
) -> DataFrame:
    """Downsample and expire the metric history as of the run time. Raw samples are not required."""
    metric_history = MetricHistory(spark, history, RetentionPolicy.parse(tiers))
    if not metric_history.table.version.number:
        raise MissingSourceError(f"no metric history at {history}")
    metric_history.age(run_time)
    return metric_history.read()
