"""Recommend the smallest type in each running instance's family that can handle its peak load."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fleetmeter.functions.machines import aws_family
from fleetmeter.functions.periods import MonthRange, as_utc
from fleetmeter.functions.text import whole_number
from fleetmeter.operators.lookup import Lookup
from fleetmeter.operators.parsing import evaluate_once
from fleetmeter.plans.billing import get_ec2_usage
from fleetmeter.plans.metrics import CPU_UTILIZATION, MEMORY_UTILIZATION

LOOKBACK_DAYS = 5
TARGET_PERCENT = 80.0


def get_known_instance_types(line_items: DataFrame) -> DataFrame:
    """Return each billed `instance_type` with its most frequent `vcpus` value, breaking ties by the larger value."""
    type_rows = line_items.selectExpr(
        "product_instance_type AS instance_type", "product_vcpu"
    ).filter("instance_type != ''")
    parsed = (
        type_rows.groupBy(*type_rows.columns)
        .count()
        .withColumn("vcpus", whole_number(col("product_vcpu")))
    )
    frequencies = (
        parsed.filter("vcpus > 0")
        .groupBy("instance_type", "vcpus")
        .agg(F.sum("count").alias("votes"))
    )
    return frequencies.groupBy("instance_type").agg(
        expr("max_by(vcpus, (votes, vcpus)) AS vcpus")
    )


def recommend_sizes(
    instances: DataFrame,
    points: DataFrame,
    instance_types: DataFrame,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    target_percent: float = TARGET_PERCENT,
) -> DataFrame:
    """Recommend the smallest type in each running instance's family that keeps peak utilization within the target.

    Memory scales with vCPUs within a family, so sizing uses the higher of the CPU and memory peaks. Ties on
    vCPU count are broken in favour of the current type, then by name.
    """
    end = as_utc(run_time)
    recent_points = points.filter(
        col("ts").between(end - timedelta(days=lookback_days), end)
    )
    utilization = recent_points.filter(
        CPU_UTILIZATION.selects() | MEMORY_UTILIZATION.selects()
    )
    peaks = utilization.groupBy(expr("dimension_value AS instance_id")).agg(
        F.max(when(CPU_UTILIZATION.selects(), col("metric_value"))).alias(
            "max_cpu_pct"
        ),
        F.max(when(MEMORY_UTILIZATION.selects(), col("metric_value"))).alias(
            "max_mem_pct"
        ),
    )
    family = aws_family(col("instance_type")).alias("family")
    running = instances.filter("state = 'running'").select(
        "instance_id", "instance_type", family
    )
    sizes_by_family = instance_types.groupBy(family).agg(
        expr("collect_list((instance_type AS name, vcpus)) AS sizes")
    )
    enriched = evaluate_once(
        Lookup.measure(sizes_by_family)
        .attach(running, ["family"], "left")
        .join(peaks, "instance_id", "left"),
        vcpus=expr("get(filter(sizes, size -> size.name = instance_type), 0).vcpus"),
    )
    load_sql = "if(max_cpu_pct IS NULL OR max_mem_pct IS NULL, NULL, vcpus * greatest(max_cpu_pct, max_mem_pct))"
    best_fit = expr(
        f"""
        array_min(transform(
            filter(sizes, size -> {float(target_percent)!r}D * size.vcpus >= load),
            size -> (size.vcpus AS vcpus, size.name != instance_type AS differs, size.name AS name)))"""
    )
    return evaluate_once(
        enriched.withColumn("load", expr(load_sql)), best=best_fit
    ).selectExpr(
        "instance_id",
        "instance_type",
        "vcpus",
        "max_cpu_pct",
        "max_mem_pct",
        """CASE WHEN load IS NULL THEN 'unknown' WHEN best IS NULL THEN 'no_fit'
                WHEN best.vcpus < vcpus THEN 'downsize' WHEN best.vcpus = vcpus THEN 'keep' ELSE 'upsize'
           END AS action""",
        "best.name AS recommended_type",
        "best.vcpus AS recommended_vcpus",
    )


def savings(
    recommendations: DataFrame,
    instances: DataFrame,
    line_items: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Sum the vCPUs the recommendations free or add per account and family, plus vCPU-hours at last month's usage."""
    usage = get_ec2_usage(line_items, MonthRange.completed(as_utc(run_time), 1))
    hours = usage.groupBy(expr("resource_id AS instance_id")).agg(
        expr("sum(hours) AS hours")
    )
    enriched = recommendations.join(
        instances.select("instance_id", "account_id"), "instance_id"
    ).join(hours, "instance_id", "left")
    vcpu_deltas = enriched.withColumn("fewer", expr("vcpus - recommended_vcpus"))
    totals = vcpu_deltas.groupBy(
        "account_id", aws_family(col("instance_type")).alias("family")
    ).agg(
        expr("count(*) AS instances"),
        expr("count_if(action = 'downsize') AS downsized"),
        expr("count_if(action = 'upsize') AS upsized"),
        expr("count_if(action IN ('unknown', 'no_fit')) AS undecided"),
        expr("sum(if(fewer > 0, fewer, 0)) AS freed_vcpus"),
        expr("sum(if(fewer < 0, -fewer, 0)) AS added_vcpus"),
        expr("sum(coalesce(fewer, 0)) AS net_vcpus"),
        expr("sum(if(fewer > 0, fewer * coalesce(hours, 0), 0)) AS freed_vcpu_hours"),
        expr("sum(if(fewer < 0, -fewer * coalesce(hours, 0), 0)) AS added_vcpu_hours"),
    )
    return totals.withColumn(
        "net_vcpu_hours", expr("freed_vcpu_hours - added_vcpu_hours")
    )
