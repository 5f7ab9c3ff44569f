"""Peak utilization per instance, used as input for right-sizing."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetmeter.functions.machines import aws_region
from fleetmeter.functions.periods import as_utc, utc_date
from fleetmeter.plans.metrics import INSTANCE_DIMENSION

# Metrics whose peaks are summed into each output column. Memory is only reported by the monitoring agent.
CPU = ("CPUUtilization",)
MEMORY_BYTE_METRICS = ("mem_used", "mem_cached", "mem_buffered", "mem_slab")
NETWORK_BYTE_METRICS = ("NetworkIn", "NetworkOut")
DISK_BYTE_METRICS = ("EBSReadBytes", "EBSWriteBytes", "DiskReadBytes", "DiskWriteBytes")
DISK_OPERATION_METRICS = ("EBSReadOps", "EBSWriteOps", "DiskReadOps", "DiskWriteOps")
METRICS_BY_NAMESPACE = {
    "AWS/EC2": CPU + NETWORK_BYTE_METRICS + DISK_BYTE_METRICS + DISK_OPERATION_METRICS,
    "CWAgent": MEMORY_BYTE_METRICS,
}

PEAK_COLUMNS = ("max_cpu_pct", "max_mem_gb", "max_net_mbps", "max_disk_mbs", "max_iops")
DAILY_SERIES_KEYS = ("instance_id", "namespace", "metric_name", "day")


def instance_peaks(
    instances: DataFrame,
    points: DataFrame,
    run_time: datetime,
    lookback_days: int = 1,
    period_seconds: int = 60,
) -> DataFrame:
    """Return the five peak metrics and a `reports_memory` flag for each instance.

    Byte and operation metrics are totals over `period_seconds` and are converted to rates. Peaks of related
    metrics are summed even if they occur at different times, so the result may overestimate the true peak.
    """
    end = as_utc(run_time)
    metric_filter = " OR ".join(
        f"namespace = '{namespace}' AND metric_name IN {names}"
        for namespace, names in METRICS_BY_NAMESPACE.items()
    )
    samples = points.filter(
        f"dimension_name = '{INSTANCE_DIMENSION}' AND ({metric_filter})"
    ).filter(col("ts").between(end - timedelta(days=lookback_days), end))
    metrics = [name for names in METRICS_BY_NAMESPACE.values() for name in names]
    peaks = samples.groupBy(expr("dimension_value AS instance_id")).agg(
        *(
            expr(f"max(metric_value) FILTER (WHERE metric_name = '{name}') AS {name}")
            for name in metrics
        )
    )
    instances_with_peaks = instances.withColumn(
        "region", aws_region(col("availability_zone"))
    ).join(peaks, "instance_id", "left")
    return instances_with_peaks.selectExpr(
        "instance_id AS uuid",
        "'AWS' AS cloud_csp",
        "instance_type",
        "region",
        f"{_sum_metrics_sql(CPU)} AS max_cpu_pct",
        f"if(mem_used != 0, {_sum_metrics_sql(MEMORY_BYTE_METRICS)} / {2**30}, 0) AS max_mem_gb",
        f"{_sum_metrics_sql(NETWORK_BYTE_METRICS)} * 8 / {period_seconds * 10**6} AS max_net_mbps",
        f"{_sum_metrics_sql(DISK_BYTE_METRICS)} / {period_seconds * 2**20} AS max_disk_mbs",
        f"try_cast(rint({_sum_metrics_sql(DISK_OPERATION_METRICS)} / {period_seconds}) AS bigint) AS max_iops",
        "coalesce(mem_used != 0, false) AS reports_memory",
    )


def to_peak_candidates(points: DataFrame) -> DataFrame:
    """Convert non-null instance samples to the daily peak schema."""
    samples = points.filter(
        f"dimension_name = '{INSTANCE_DIMENSION}' AND metric_value IS NOT NULL"
    )
    return samples.withColumn("day", utc_date(col("ts"))).selectExpr(
        "dimension_value AS instance_id",
        "namespace",
        "metric_name",
        "day",
        "metric_value AS peak",
        "ts AS peak_at",
    )


def daily_peaks(candidates: DataFrame) -> DataFrame:
    """Return the highest candidate per series and day, breaking ties by earliest timestamp."""
    max_peak = expr("max(struct(peak, -unix_micros(peak_at) AS earliness)) AS best")
    return (
        candidates.groupBy(*DAILY_SERIES_KEYS)
        .agg(max_peak)
        .selectExpr(
            *DAILY_SERIES_KEYS,
            "best.peak",
            "timestamp_micros(-best.earliness) AS peak_at",
        )
    )


def rollup_daily_peaks(
    instances: DataFrame, daily: DataFrame, run_time: datetime, days: int = 5
) -> DataFrame:
    """Compute `instance_peaks` over the last `days` complete days from `daily_peaks` instead of raw samples."""
    midnight = as_utc(run_time).replace(hour=0, minute=0, second=0, microsecond=0)
    points = daily.filter(col("peak_at") < midnight).selectExpr(
        "instance_id AS dimension_value",
        f"'{INSTANCE_DIMENSION}' AS dimension_name",
        "namespace",
        "metric_name",
        "peak_at AS ts",
        "peak AS metric_value",
    )
    return instance_peaks(instances, points, midnight, days)


def _sum_metrics_sql(metrics: Sequence[str]) -> str:
    return f"({' + '.join(f'coalesce({name}, 0)' for name in metrics)})"
