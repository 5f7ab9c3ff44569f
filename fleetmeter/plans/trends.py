"""CPU vendor migration trends over the twelve completed months before a run date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from fleetmeter.functions.machines import VENDORS, aws_region, aws_vendor
from fleetmeter.functions.periods import (
    MonthRange,
    hours_in_month,
    month_label,
    quarter_name,
)
from fleetmeter.functions.text import default_if_empty
from fleetmeter.operators.lookup import Lookup
from fleetmeter.operators.ordering import find_value_changes
from fleetmeter.plans.billing import (
    get_compute_engine_charges,
    get_ec2_charges_for_months,
    get_ec2_usage,
)
from fleetmeter.plans.vcpus import (
    aggregate_aws_groups,
    aws_machines,
    get_aws_usage_rows,
)
from fleetmeter.plans.vendor_report import vendor_sum_aggregates
from fleetmeter.workspace import materialize

# A theta sketch retains 2^14 hashes: exact up to that many instances, with about 0.8% relative error above it.
SKETCH_BITS = 14


def compute_ec2_hours_trend(line_items: DataFrame, run_date: date) -> DataFrame:
    """Sum monthly instance hours by instance type (with its vendor) and, separately, by region."""
    charges = get_ec2_charges_for_months(line_items, MonthRange.completed(run_date))
    monthly_hours = charges.groupBy("year", "month", "instance_type", "zone").agg(
        expr("sum(hours) AS hours")
    )
    unpivoted = monthly_hours.withColumn("region", aws_region(col("zone"))).unpivot(
        ["year", "month", "hours"], ["instance_type", "region"], "dimension", "item"
    )
    arch = when(expr("dimension = 'instance_type'"), aws_vendor(col("item"))).alias(
        "arch"
    )
    return unpivoted.groupBy("year", "month", "dimension", "item", arch).agg(
        expr("coalesce(sum(hours), 0) AS hours")
    )


def compute_core_sku_trend(billing: DataFrame, run_date: date) -> DataFrame:
    """Monthly vCPU-hours of each Compute Engine core SKU, whose names carry the machine series."""
    charges = get_compute_engine_charges(
        billing, MonthRange.completed(run_date)
    ).filter("contains(sku, 'Core')")
    return charges.groupBy("year", "month", "sku").agg(
        expr("coalesce(sum(amount), 0) AS usage_hours")
    )


def compute_account_vendor_shift(line_items: DataFrame, run_date: date) -> DataFrame:
    """Compare each vendor's provisioned vCPUs and share per account between the first and last month."""
    months = MonthRange.completed(run_date)
    is_first_month, is_last_month = (
        f"(year = {start.year} AND month = {start.month})"
        for start in (months.first, months.last)
    )
    usage = get_aws_usage_rows(line_items, months).filter(
        f"{is_first_month} OR {is_last_month}"
    )
    groups = aggregate_aws_groups(
        aws_machines(usage, by=["account_id"]), by=["account_id"]
    )
    # Accounts are already aggregated to region and family, so one shuffle serves both the groupBy and the window.
    by_vendor = groups.repartition("account_id").groupBy("account_id", "arch")
    vendor_totals = by_vendor.agg(
        expr(f"sum(if({is_first_month}, vcpus, 0)) AS first_vcpus"),
        expr(f"sum(if({is_last_month}, vcpus, 0)) AS last_vcpus"),
    )
    return vendor_totals.selectExpr(
        "*",
        "try_divide(first_vcpus, sum(first_vcpus) OVER (PARTITION BY account_id)) AS first_share",
        "try_divide(last_vcpus, sum(last_vcpus) OVER (PARTITION BY account_id)) AS last_share",
        "last_vcpus - first_vcpus AS vcpus_change",
    )


def count_vendor_transitions(line_items: DataFrame, run_date: date) -> DataFrame:
    """Count vendor changes between an instance's consecutive line items, by month and vendor pair."""
    months = MonthRange.completed(run_date)
    has_id_and_type = "resource_id != '' AND instance_type != ''"
    vendor = aws_vendor(col("instance_type"))
    # Few instances ever change vendor. Find them with an aggregation first to avoid sorting the rest.
    instance_types = (
        get_ec2_charges_for_months(line_items, months)
        .filter(has_id_and_type)
        .select("resource_id", "instance_type")
        .distinct()
    )
    vendor_flags = instance_types.groupBy("resource_id").agg(
        *(bool_or(vendor == name).alias(name) for name in VENDORS)
    )
    multi_vendor_ids = vendor_flags.filter(
        f"{' + '.join(f'int({name})' for name in VENDORS)} > 1"
    ).select("resource_id")

    usage = Lookup.measure(multi_vendor_ids).attach(
        get_ec2_usage(line_items, months).filter(has_id_and_type),
        ["resource_id"],
        "left_semi",
    )
    history = materialize(
        usage.select(
            "resource_id",
            "used_at",
            "line_item_id",
            "year",
            "month",
            "vcpus",
            vendor.alias("to_arch"),
        )
    )
    transitions = find_value_changes(
        history.frame,
        ["resource_id"],
        ["used_at", "line_item_id"],
        "to_arch",
        "from_arch",
    )
    return transitions.groupBy("year", "month", "from_arch", "to_arch").agg(
        expr("count(*) AS moves"),
        expr("count(DISTINCT resource_id) AS instances"),
        expr("sum(vcpus) AS vcpus"),
    )


def approximate_instance_counts(line_items: DataFrame, run_date: date) -> DataFrame:
    """Estimate distinct instance counts per region by month, by quarter and overall.

    Line items are scanned once to build a sketch per region and month; these are merged for longer periods.
    A theta sketch retains the smallest hashes seen, so duplicates and row order do not affect the estimate.
    """
    usage = get_ec2_usage(line_items, MonthRange.completed(run_date)).filter(
        "resource_id != ''"
    )
    monthly_sketches = usage.groupBy(
        default_if_empty(col("region"), "unknown").alias("region"), "year", "month"
    ).agg(
        expr("count(*) AS line_items"),
        theta_sketch_agg("resource_id", SKETCH_BITS).alias("sketch"),
    )
    year, month = col("year"), col("month")
    periods = array(
        month_label(year, month), concat_ws("-", year, quarter_name(month)), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(
            expr("sum(line_items) AS line_items"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "instances"
            ),
        )
    )


def compare_average_to_provisioned(long_table: DataFrame) -> DataFrame:
    """Compare average running vCPUs with provisioned vCPUs per month and vendor."""
    grouped = long_table.filter("vcpu_hours > 0").groupBy("year", "month", "arch")
    totals = grouped.agg(
        expr("sum(vcpu_hours) AS hours"), expr("sum(vcpus) AS provisioned_vcpus")
    )
    return totals.withColumn(
        "month_hours", hours_in_month(col("year"), col("month"))
    ).selectExpr(
        "year",
        "month",
        "arch",
        "month_hours",
        "hours / month_hours AS average_vcpus",
        "provisioned_vcpus",
        "try_divide(hours / month_hours, provisioned_vcpus) AS running_share",
    )


def forecast_vendor_shares(
    records: DataFrame, months_ahead: int = 3, min_months: int = 6
) -> DataFrame:
    """Forecast each vendor's monthly share of vCPU-hours per cloud and region using linear regression."""
    indexed = records.selectExpr(
        "cloud",
        "region",
        "arch",
        "vcpu_hours AS hours",
        "year * 12 + month - 1 AS month_no",
    )
    monthly = indexed.groupBy("cloud", "region", "month_no").agg(
        *vendor_sum_aggregates("hours"), expr("sum(hours) AS hours")
    )
    share_exprs = {
        vendor: expr(f"coalesce({vendor.lower()}_hours, 0) / hours")
        for vendor in VENDORS
    }
    shares = monthly.withColumns(share_exprs).unpivot(
        ["cloud", "region", "month_no"], list(VENDORS), "arch", "share"
    )
    regressions = shares.groupBy("cloud", "region", "arch").agg(
        expr("int(count(*)) AS months_fitted"),
        expr("max(month_no) AS last_month"),
        expr("avg(month_no) AS mean_month"),
        expr("avg(share) AS mean_share"),
        expr("regr_slope(share, month_no) AS slope"),
    )
    last_month = col("last_month")
    forecast_months = regressions.filter(col("months_fitted") >= min_months).withColumn(
        "month_no", explode(sequence(last_month + 1, last_month + months_ahead))
    )
    return forecast_months.selectExpr(
        "cloud",
        "region",
        "arch",
        "int(month_no DIV 12) AS year",
        "month_no % 12 + 1 AS month",
        "months_fitted",
        "least(1, greatest(0, mean_share + slope * (month_no - mean_month))) AS forecast_share",
    )
