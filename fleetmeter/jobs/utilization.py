"""Jobs for right-sizing, metric statistics, alarm evaluation and idle instance detection."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, format_string

from fleetmeter.errors import MissingSourceError
from fleetmeter.plans import rightsizing
from fleetmeter.plans.alarms import Alarm, build_alarm
from fleetmeter.plans.idleness import IdleRule
from fleetmeter.plans.metrics import INSTANCE_DIMENSION, compute_period_statistics
from fleetmeter.plans.peaks import instance_peaks, rollup_daily_peaks
from fleetmeter.sinks.output import Output
from fleetmeter.sources.aws_replies import read_instances, read_metric_points
from fleetmeter.sources.tables import read_table
from fleetmeter.streaming.metrics import DailyPeakStream
from fleetmeter.workspace import checkpoint, run_concurrently

# CSV headers for the right-sizing export, and decimal places for its floating-point columns.
PEAK_HEADER = {
    "uuid": "uuid",
    "cloud_csp": "cloud_csp",
    "instance_type": "instance type",
    "region": "region",
    "max_cpu_pct": "max cpu%",
    "max_mem_gb": "max mem used",
    "max_net_mbps": "max network bw",
    "max_disk_mbs": "max disk bw used",
    "max_iops": "max iops",
}
PEAK_DECIMALS = {
    "max_cpu_pct": 2,
    "max_mem_gb": 2,
    "max_net_mbps": 8,
    "max_disk_mbs": 2,
}


def export_instance_peaks(
    spark: SparkSession,
    instances: str,
    metrics: str,
    output: str,
    run_time: datetime,
    lookback_days: int = 1,
    period_seconds: int = 60,
) -> DataFrame:
    """Export each instance's peak CPU, memory, network, disk bandwidth and IOPS for right-sizing."""
    inventory = read_instances(spark, instances)
    points = read_metric_points(spark, metrics, "Maximum")
    return _export_peaks(
        instance_peaks(inventory, points, run_time, lookback_days, period_seconds),
        output,
    )


def export_stored_peaks(
    spark: SparkSession,
    instances: str,
    store: str,
    output: str,
    run_time: datetime,
    lookback_days: int = 5,
) -> DataFrame:
    """Export instance peaks for the last complete days from the daily-peaks stream's table, without reading samples."""
    daily_peaks_table = DailyPeakStream(spark, store).peaks
    if not daily_peaks_table.version.number:
        raise MissingSourceError(f"no daily peaks at {store}")
    peaks = rollup_daily_peaks(
        read_instances(spark, instances),
        daily_peaks_table.read(),
        run_time,
        lookback_days,
    )
    return _export_peaks(peaks, output)


def recommend_sizes(
    spark: SparkSession,
    instances: str,
    metrics: str,
    aws_source: str,
    output: str,
    run_time: datetime,
    lookback_days: int = rightsizing.LOOKBACK_DAYS,
    target_percent: float = rightsizing.TARGET_PERCENT,
) -> DataFrame:
    """Write the smallest billed size in each running instance's family that covers its peak CPU and memory usage."""
    inventory = read_instances(spark, instances)
    points = read_metric_points(spark, metrics, "Maximum")
    instance_types = rightsizing.get_known_instance_types(
        read_table(spark, aws_source, "aws_usage")
    )
    recommendations = rightsizing.recommend_sizes(
        inventory, points, instance_types, run_time, lookback_days, target_percent
    )
    return Output(output).table("recommendations", recommendations)


def report_rightsizing_savings(
    spark: SparkSession,
    instances: str,
    metrics: str,
    aws_source: str,
    output: str,
    run_time: datetime,
    lookback_days: int = rightsizing.LOOKBACK_DAYS,
    target_percent: float = rightsizing.TARGET_PERCENT,
) -> DataFrame:
    """Write size recommendations and the resulting change in vCPUs and vCPU-hours per account and family."""
    recommendations = recommend_sizes(
        spark,
        instances,
        metrics,
        aws_source,
        output,
        run_time,
        lookback_days,
        target_percent,
    )
    inventory = read_instances(spark, instances)
    line_items = read_table(spark, aws_source, "aws_usage")
    return Output(output).table(
        "savings", rightsizing.savings(recommendations, inventory, line_items, run_time)
    )


def export_metric_statistics(
    spark: SparkSession,
    metrics: str,
    output: str,
    run_time: datetime,
    lookback_minutes: int = 60,
    period_seconds: int = 300,
    namespace: str | None = None,
    metric: str | None = None,
    statistic: str = "Average",
) -> DataFrame:
    """Write the count, average and maximum per series and period, optionally filtered by namespace or metric."""
    points = read_metric_points(spark, metrics, statistic, namespace)
    for column, filter_value in (("namespace", namespace), ("metric_name", metric)):
        if filter_value:
            points = points.filter(col(column) == filter_value)
    return Output(output).table(
        "statistics",
        compute_period_statistics(points, run_time, lookback_minutes, period_seconds),
    )


def evaluate_alarm(
    spark: SparkSession,
    metrics: str,
    output: str,
    namespace: str,
    metric: str,
    statistic: str,
    threshold: float,
    period_seconds: int,
    periods: int = Alarm.periods,
    dimension: str = INSTANCE_DIMENSION,
) -> DataFrame:
    """Write the periods in which a metric's statistic has exceeded the threshold for `periods` consecutive periods."""
    alarm = build_alarm(
        namespace, metric, statistic, threshold, period_seconds, periods, dimension
    )
    points = read_metric_points(spark, metrics, statistic.title(), namespace, dimension)
    return Output(output).table("alarms", alarm.evaluate(points))


def scan_idle_instances(
    spark: SparkSession,
    instances: str,
    metrics: str,
    output: str,
    run_time: datetime,
    window_minutes: int = IdleRule.window_minutes,
    cpu_threshold: float = IdleRule.cpu_threshold,
) -> DataFrame:
    """Write a notice for every idle instance, and a list of those whose tag allows them to be stopped."""
    inventory = read_instances(spark, instances)
    points = read_metric_points(spark, metrics, "Maximum")
    writer = Output(output)
    idle_instances = IdleRule(window_minutes, cpu_threshold).idle_instances(
        inventory, points, run_time
    )
    notices = writer.table("idle_notices", idle_instances)
    writer.table(
        "stop_list", notices.filter("action = 'stop'").select("instance_id", "region")
    )
    return notices


def _export_peaks(df: DataFrame, output: str) -> DataFrame:
    peaks = checkpoint(df)
    formatted_peaks = peaks.withColumns(
        {
            name: format_string(f"%.{decimals}f", bround(name, decimals))
            for name, decimals in PEAK_DECIMALS.items()
        }
    )
    without_memory_metrics = peaks.filter("NOT reports_memory").select("uuid")
    writer = Output(output)
    run_concurrently(
        peaks.sparkSession,
        partial(writer.csv, "instance_peaks", formatted_peaks, header=PEAK_HEADER),
        partial(
            writer.notices,
            "without_memory_metrics",
            without_memory_metrics,
            "instance without memory metrics",
        ),
    )
    return peaks.drop("reports_memory")
