"""Queries for peak utilization, alarms and idle instances, based on monitoring samples."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetmeter.jobs import history, streams, utilization
from fleetmeter.plans import metrics
from fleetmeter.plans.alarms import HIGH_MEMORY_ALARM, TERMINATING_CAPACITY_ALARM
from fleetmeter.plans.peaks import instance_peaks, rollup_daily_peaks
from fleetmeter.plans.workload_profiles import cluster_instances
from fleetmeter.queries import ARRIVAL_CUTOFFS, SNAPSHOT_TIME
from fleetmeter.sources.tables import load, table_path
from fleetmeter.streaming.metrics import (
    AlarmEpisodeStream,
    DailyPeakStream,
    IdleWindowStream,
)
from fleetmeter.workspace import run_folder

# Times at which all but the snapshot's last two hours has aged out of the 1-minute, 5-minute and 1-hour tiers.
COMPACTION_RUN_TIMES = tuple(
    datetime(*day, 10, tzinfo=UTC)
    for day in ((2026, 2, 25), (2026, 4, 14), (2027, 5, 11))
)


def instance_peak_export(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export each instance's peak CPU, memory, network, disk bandwidth and IOPS over the last day."""
    instances_path = table_path(data_dir, "ec2_instances")
    points_path = table_path(data_dir, "metric_points")
    return utilization.export_instance_peaks(
        spark, instances_path, points_path, run_folder(spark, "peaks"), run_time
    )


def instance_peak_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily peaks per instance and metric from the sample stream."""
    stream = DailyPeakStream(spark, run_folder(spark, "daily-peaks"))
    return stream.catch_up(table_path(data_dir, "metric_points"), ARRIVAL_CUTOFFS)


def instance_peaks_from_daily(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    store: str | None = None,
) -> DataFrame:
    """Roll up the stored daily peaks into per-instance peaks over the last five full days.

    If `store` points to a daily-peaks stream folder, no samples are read. Otherwise the daily peaks are built first.
    """
    daily_peaks_df = (
        DailyPeakStream(spark, store).result()
        if store
        else instance_peak_stream(spark, data_dir)
    )
    return rollup_daily_peaks(
        load(spark, data_dir, "ec2_instances"), daily_peaks_df, run_time
    )


def instance_rightsizing(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the smallest same-family size that fits each running instance's five-day peaks at 80% utilization."""
    source_paths = (
        table_path(data_dir, table)
        for table in ("ec2_instances", "metric_points", "aws_usage")
    )
    return utilization.recommend_sizes(
        spark, *source_paths, run_folder(spark, "rightsizing"), run_time
    )


def rightsizing_savings(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the vCPUs and monthly vCPU-hours that the recommended sizes would free or add per account and family."""
    source_paths = (
        table_path(data_dir, table)
        for table in ("ec2_instances", "metric_points", "aws_usage")
    )
    return utilization.report_rightsizing_savings(
        spark, *source_paths, run_folder(spark, "rightsizing"), run_time
    )


def metric_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the samples as history, compact it through all retention tiers, and return a snapshot per run."""
    folder = run_folder(spark, "history")
    points_path = table_path(data_dir, "metric_points")
    history_df = history.add_metric_history(
        spark, points_path, folder, SNAPSHOT_TIME, delivery=1
    )
    snapshots_df = history_df.select(lit(SNAPSHOT_TIME).alias("run_at"), "*")
    for run_time in COMPACTION_RUN_TIMES:
        snapshots_df = snapshots_df.union(
            history.compact_metric_history(spark, folder, run_time).select(
                lit(run_time), "*"
            )
        )
    return snapshots_df


def alarm_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alarm transitions that late samples confirm, retract or add, at feed delays of 0, 1, 10 and 60 minutes."""
    return streams.review_alarm_lateness(
        spark, table_path(data_dir, "metric_points"), run_folder(spark, "lateness")
    )


def metric_period_statistics(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the five-minute average and maximum of each series over the last hour."""
    return metrics.compute_period_statistics(
        _load_metric_points(spark, data_dir), run_time
    )


def memory_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute periods in which an instance's memory usage exceeded 80% for two consecutive periods."""
    return HIGH_MEMORY_ALARM.evaluate(_load_metric_points(spark, data_dir))


def memory_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The episodes of the high-memory alarm, kept current as the samples stream in."""
    stream = AlarmEpisodeStream(spark, run_folder(spark, "memory-alarm"))
    return stream.catch_up(table_path(data_dir, "metric_points"), ARRIVAL_CUTOFFS)


def scaling_group_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute periods in which a scaling group had been losing capacity for two consecutive periods."""
    return TERMINATING_CAPACITY_ALARM.evaluate(_load_metric_points(spark, data_dir))


def scaling_group_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute terminating-capacity alarm episodes per scaling group from the sample stream."""
    stream = AlarmEpisodeStream(
        spark, run_folder(spark, "capacity-alarm"), TERMINATING_CAPACITY_ALARM
    )
    return stream.catch_up(table_path(data_dir, "metric_points"), ARRIVAL_CUTOFFS)


def idle_instance_scan(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find running instances that have been idle for two hours, and mark each to be stopped or only reported."""
    instances_path = table_path(data_dir, "ec2_instances")
    points_path = table_path(data_dir, "metric_points")
    return utilization.scan_idle_instances(
        spark, instances_path, points_path, run_folder(spark, "idle-scan"), run_time
    )


def idle_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each instance's idle two-hour sliding windows from the sample stream."""
    stream = IdleWindowStream(spark, run_folder(spark, "idle-windows"))
    return stream.catch_up(table_path(data_dir, "metric_points"), ARRIVAL_CUTOFFS)


def cpu_percentiles_approx(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute approximate five-day CPU percentiles per instance type, since isolated peaks overstate usage."""
    return metrics.compute_cpu_percentiles(
        _load_metric_points(spark, data_dir),
        load(spark, data_dir, "ec2_instances"),
        run_time,
    )


def utilization_clusters(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Cluster instances into four workload profiles by their peaks over the last day."""
    return cluster_instances(
        instance_peaks(
            load(spark, data_dir, "ec2_instances"),
            _load_metric_points(spark, data_dir),
            run_time,
        )
    )


def _load_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_points")
