"""VM portfolios: VM counts and usage hours by region, size and pricing model.

Every portfolio has the columns cloud, region, size, quantity, total_hours and pricing_model. AWS and Azure
billing data provides metered hours; for the other sources each VM is assumed to run for the whole month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    regexp_extract,
    row_number,
    when,
)

from fleetmeter.functions.machines import aws_region
from fleetmeter.functions.periods import MonthRange
from fleetmeter.functions.text import last_path_segment, non_empty, number, trimmed
from fleetmeter.plans.azure_usage import get_last_month_vms
from fleetmeter.plans.billing import (
    INSTANCE_USAGE_TYPE,
    get_compute_engine_charges,
    get_ec2_charges,
    is_instance_charge,
)
from fleetmeter.sources.csv_files import CsvFiles
from fleetmeter.sources.documents import parse_documents
from fleetmeter.workspace import MaterializedResult

HOURS_PER_MONTH = 730
PAGE_SIZE = 1_000

RESERVED = "Reserved"
SPOT = "Spot"
ON_DEMAND = "On-Demand"
NOT_SUPPORTED = "not supported"

GROUP_KEYS = ("region", "size", "pricing_model")
SIZE_SORT_KEYS = ("size", "region", "pricing_model")


def aws_portfolio(
    line_items: DataFrame, run_date: date, default_pricing: str = NOT_SUPPORTED
) -> DataFrame:
    """Build last month's EC2 portfolio with one row per zone, size and purchase option."""
    return _build_metered_portfolio(
        _get_last_month_usage(line_items, run_date),
        ["purchase_option"],
        _pricing_from_purchase_option(default_pricing),
    )


def build_aws_portfolio_by_region(line_items: DataFrame, run_date: date) -> DataFrame:
    """Build last month's EC2 portfolio with one row per region, size and pricing model.

    Summing the per-zone rows would double-count instances that changed zone.
    """
    usage = _get_last_month_usage(line_items, run_date).withColumns(
        {
            "region": aws_region(col("zone")),
            "pricing_model": _pricing_from_purchase_option(NOT_SUPPORTED),
        }
    )
    groups = usage.groupBy("region", expr("instance_type AS size"), "pricing_model")
    return _select_template_columns(
        groups.agg(*_quantity_and_hours_aggregates()), "AWS"
    )


def build_legacy_portfolio(reports: CsvFiles) -> DataFrame:
    """Build a portfolio from legacy AWS reports with one row per zone, size, reservation and pricing term."""
    pricing_keys = ["reserved_instance_arn", "pricing_term"]
    usage = _get_legacy_charges(reports, ["line_item_type", *pricing_keys])
    pricing = when(expr("reserved_instance_arn != ''"), RESERVED).otherwise(
        _spot_or_on_demand(col("pricing_term") == SPOT)
    )
    return _build_metered_portfolio(
        usage.filter("line_item_type = 'Usage' AND instance_type != ''"),
        pricing_keys,
        pricing,
    )


def build_legacy_portfolio_for_sizes(
    reports: CsvFiles, size_contains: str
) -> DataFrame:
    """Build a portfolio of the matching sizes from legacy AWS reports, priced by purchase option."""
    usage = _get_legacy_charges(reports, ["record_type", "purchase_option"]).filter(
        "record_type = 'LineItem'"
    )
    matching_usage = usage.filter(col("instance_type").contains(size_contains))
    return _build_metered_portfolio(
        matching_usage,
        ["purchase_option"],
        _pricing_from_purchase_option(NOT_SUPPORTED),
    )


def gcp_portfolio(
    billing: DataFrame, run_date: date, hours_per_month: int = HOURS_PER_MONTH
) -> DataFrame:
    """The Compute Engine VMs that were billed last month."""
    charges = get_compute_engine_charges(
        billing, MonthRange.completed(run_date, 1)
    ).filter("machine_type IS NOT NULL")
    vms = charges.withColumns(
        {
            "size": col("machine_type"),
            "pricing_model": _spot_or_on_demand(
                col("sku").rlike("(?i)spot|preemptible")
            ),
        }
    )
    return _build_estimated_portfolio(
        vms, "GCP", count_distinct("vm_name"), hours_per_month
    )


def gcp_asset_portfolio(
    documents: DataFrame,
    hours_per_month: int = HOURS_PER_MONTH,
    running_only: bool = False,
) -> DataFrame:
    """The Compute Engine VMs in an asset snapshot. Assets without a region or machine type are left out."""
    assets = parse_documents(documents, "gcp_asset").select("resource.data.*")
    if running_only:
        assets = assets.filter("status = 'RUNNING'")
    vms = assets.withColumns(
        {
            "region": regexp_extract(
                last_path_segment(col("zone")), "[a-z]+-[a-z]+[0-9]+", 0
            ),
            "size": last_path_segment(col("machineType")),
            "pricing_model": _spot_or_on_demand(
                expr("scheduling.provisioningModel = 'SPOT' OR scheduling.preemptible")
            ),
        }
    )
    return _build_estimated_portfolio(
        vms.filter("region != '' AND size IS NOT NULL"),
        "GCP",
        count("*"),
        hours_per_month,
    )


def azure_portfolio(
    documents: DataFrame,
    hours_per_month: int = HOURS_PER_MONTH,
    running_only: bool = False,
) -> DataFrame:
    """Build a portfolio of the standalone VMs in an Azure resource snapshot."""
    resources = parse_documents(documents, "azure_resource")
    machines = resources.filter("lower(type) = 'microsoft.compute/virtualmachines'")
    if running_only:
        machines = machines.filter(
            "lower(properties.extended.instanceView.powerState.code) = 'powerstate/running'"
        )
    vms = machines.withColumns(
        {
            "region": expr("coalesce(location, '')"),
            "size": expr("coalesce(properties.hardwareProfile.vmSize, '')"),
            "pricing_model": _spot_or_on_demand(
                expr("lower(properties.priority) = 'spot'")
            ),
        }
    )
    return _build_estimated_portfolio(vms, "Azure", count("*"), hours_per_month)


def build_azure_billed_portfolio(exports: CsvFiles, run_date: date) -> DataFrame:
    """Build last month's portfolio from Azure billing exports. A resized VM is counted under each size."""
    pricing = lower(trimmed(col("pricing")))
    usage = (
        get_last_month_vms(exports, run_date)
        .fillna("", ["region", "size"])
        .withColumns(
            {
                "region": trimmed(col("region")),
                "resource_id": non_empty(lower(trimmed(col("resource_id")))),
                "pricing_model": when(pricing == "reservation", RESERVED).otherwise(
                    _spot_or_on_demand(pricing == "spot")
                ),
            }
        )
    )
    return _select_template_columns(
        usage.groupBy(*GROUP_KEYS).agg(*_quantity_and_hours_aggregates()), "Azure"
    )


def get_first_page(
    portfolio: MaterializedResult, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of groups ordered by `size`, with row numbers, the total count and a truncation flag."""
    page = portfolio.frame.orderBy(*SIZE_SORT_KEYS).limit(page_size)
    return page.select(
        row_number()
        .over(Window.partitionBy("cloud").orderBy(*SIZE_SORT_KEYS))
        .alias("position"),
        "*",
        lit(portfolio.rows).cast("bigint").alias("total_groups"),
        lit(portfolio.rows > page_size).alias("truncated"),
    )


def compare_snapshot_to_billed(billed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Reconcile a snapshot portfolio's VM counts and hours against the billed portfolio."""
    unioned = billed.selectExpr(
        *GROUP_KEYS, "quantity AS billed", "0 AS listed", "-total_hours AS hours"
    ).unionByName(
        snapshot.selectExpr(
            *GROUP_KEYS, "0 AS billed", "quantity AS listed", "total_hours AS hours"
        )
    )
    comparison = unioned.groupBy(*GROUP_KEYS).agg(
        expr("sum(billed) AS billed_quantity"),
        expr("sum(listed) AS snapshot_quantity"),
        expr("sum(hours) AS hours_gap"),
    )
    hours_gap = col("hours_gap")
    finding = (
        when(hours_gap > 0, "snapshot_over")
        .when(hours_gap < 0, "snapshot_under")
        .otherwise("equal")
    )
    return comparison.withColumn("finding", finding)


def _get_last_month_usage(line_items: DataFrame, run_date: date) -> DataFrame:
    period = MonthRange.completed(run_date, 1).last
    return get_ec2_charges(line_items).filter(
        f"year = '{period:%Y}' AND month = '{period:%m}' AND line_item_type = 'Usage'"
    )


def _get_legacy_charges(reports: CsvFiles, extra_columns: Sequence[str]) -> DataFrame:
    passthrough_columns = [
        "product_code",
        "usage_type",
        "resource_id",
        "usage_amount",
        *extra_columns,
    ]
    columns = {name: [name] for name in passthrough_columns}
    columns |= {
        "zone": ["availability_zone"],
        "instance_type": ["product_instance_type"],
    }
    charges = (
        reports.mentioning(INSTANCE_USAGE_TYPE)
        .records(columns)
        .fillna("")
        .filter(is_instance_charge())
    )
    return charges.withColumn("hours", number(col("usage_amount")))


def _pricing_from_purchase_option(default_pricing: str) -> Column:
    option = col("purchase_option")
    return when(option.isin(RESERVED, SPOT, ON_DEMAND), option).otherwise(
        default_pricing
    )


def _spot_or_on_demand(is_spot: Column) -> Column:
    return when(is_spot, SPOT).otherwise(ON_DEMAND)


def _quantity_and_hours_aggregates() -> list[Column]:
    return [
        expr("count(DISTINCT resource_id) AS quantity"),
        expr("try_cast(round(sum(hours)) AS bigint) AS total_hours"),
    ]


def _build_metered_portfolio(
    usage: DataFrame, pricing_keys: Sequence[str], pricing: Column
) -> DataFrame:
    groups = usage.groupBy("zone", expr("instance_type AS size"), *pricing_keys).agg(
        *_quantity_and_hours_aggregates()
    )
    enriched = groups.withColumns(
        {"region": aws_region(col("zone")), "pricing_model": pricing}
    )
    return _select_template_columns(enriched, "AWS")


def _build_estimated_portfolio(
    vms: DataFrame, cloud: str, quantity: Column, hours_per_month: int
) -> DataFrame:
    groups = vms.groupBy(*GROUP_KEYS).agg(
        quantity.alias("quantity"), (quantity * hours_per_month).alias("total_hours")
    )
    return _select_template_columns(groups, cloud)


def _select_template_columns(groups: DataFrame, cloud: str) -> DataFrame:
    return groups.selectExpr(
        f"'{cloud}' AS cloud",
        "region",
        "size",
        "quantity",
        "total_hours",
        "pricing_model",
    )
