"""Jobs that export portfolios in the CSV template used by cost assessment tools."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.errors import MissingSourceError
from fleetmeter.filesystem import FileSystem
from fleetmeter.functions.periods import MonthRange
from fleetmeter.jobs.vcpu_exports import warn_of_skipped_files
from fleetmeter.plans import azure_usage, portfolio
from fleetmeter.plans.portfolio import HOURS_PER_MONTH, NOT_SUPPORTED, PAGE_SIZE
from fleetmeter.sinks.output import Output
from fleetmeter.sources.csv_files import open_csv
from fleetmeter.sources.documents import invalid_documents, read_documents
from fleetmeter.sources.tables import is_landed_table, read_table
from fleetmeter.workspace import materialize

log = logging.getLogger(__name__)

# Column headers of the CSV template.
TEMPLATE_HEADERS = {
    "cloud": "Cloud",
    "region": "Region",
    "size": "Size",
    "quantity": "Quantity",
    "total_hours": "Total number of hours per month",
    "pricing_model": "Pricing Model",
}
PREVIEW_LINES = 10


def export_aws_portfolio(
    spark: SparkSession,
    source: str,
    output: str,
    run_date: date,
    unknown_pricing: str = NOT_SUPPORTED,
) -> DataFrame:
    """Export last month's EC2 portfolio from Parquet line items partitioned by year and month."""
    portfolio_df = portfolio.aws_portfolio(
        read_table(spark, source, "aws_usage"), run_date, unknown_pricing
    )
    return _export_portfolio(portfolio_df, output, "aws_portfolio")


def export_aws_legacy_portfolio(
    spark: SparkSession,
    source: str,
    output: str,
    run_date: date,
    line_table: str | None = None,
) -> DataFrame:
    """Export last month's EC2 portfolio from plain or gzipped legacy CSV reports partitioned by year and month."""
    if not line_table and not FileSystem(spark).exists(source):
        raise MissingSourceError(f"no legacy reports at {source}")
    reports = open_csv(
        spark,
        [get_previous_month_folder(source, run_date)],
        line_table,
        must_match=False,
    )
    return _export_portfolio(
        portfolio.build_legacy_portfolio(reports), output, "aws_legacy_portfolio"
    )


def export_gcp_portfolio(
    spark: SparkSession,
    source: str,
    output: str,
    run_date: date,
    hours_per_month: int = HOURS_PER_MONTH,
) -> DataFrame:
    """Export last month's Compute Engine portfolio from the billing export."""
    portfolio_df = portfolio.gcp_portfolio(
        read_table(spark, source, "gcp_billing"), run_date, hours_per_month
    )
    return _export_portfolio(portfolio_df, output, "gcp_portfolio")


def export_gcp_asset_portfolio(
    spark: SparkSession,
    source: str,
    output: str,
    hours_per_month: int = HOURS_PER_MONTH,
    running_only: bool = False,
) -> DataFrame:
    """Export a portfolio estimate from Compute Engine asset documents; without any, write nothing."""
    assets = read_documents(spark, source, "gcp_asset")
    portfolio_df = portfolio.gcp_asset_portfolio(assets, hours_per_month, running_only)
    if assets.isEmpty():
        log.warning("no Compute Engine assets in %s; nothing written", source)
        return portfolio_df
    _warn_invalid_documents(assets, source, output)
    return _export_portfolio(
        portfolio_df, output, "gcp_asset_portfolio", portfolio.GROUP_KEYS
    )


def export_azure_portfolio(
    spark: SparkSession,
    source: str,
    output: str,
    hours_per_month: int = HOURS_PER_MONTH,
    running_only: bool = False,
) -> DataFrame:
    """Export a portfolio estimate from Azure resource documents."""
    resources = read_documents(spark, source, "azure_resource")
    _warn_invalid_documents(resources, source, output)
    return _export_portfolio(
        portfolio.azure_portfolio(resources, hours_per_month, running_only),
        output,
        "azure_portfolio",
    )


def export_azure_billing_portfolio(
    spark: SparkSession,
    pattern: str,
    output: str,
    run_date: date,
    line_table: str | None = None,
) -> DataFrame:
    """Export last month's Azure portfolio, with metered hours, from cost export files whose schemas may differ."""
    exports = open_csv(spark, [pattern], line_table, must_match=not line_table)
    warn_of_skipped_files(azure_usage.find_skipped_files(exports), Output(output))
    return _export_portfolio(
        portfolio.build_azure_billed_portfolio(exports, run_date),
        output,
        "azure_billing_portfolio",
    )


def export_multicloud_portfolio(
    spark: SparkSession,
    aws_source: str,
    gcp_source: str,
    azure_source: str,
    output: str,
    run_date: date,
    hours_per_month: int = HOURS_PER_MONTH,
) -> DataFrame:
    """Export a combined portfolio from AWS billing, GCP billing and Azure resources."""
    aws = portfolio.aws_portfolio(read_table(spark, aws_source, "aws_usage"), run_date)
    gcp = portfolio.gcp_portfolio(
        read_table(spark, gcp_source, "gcp_billing"), run_date, hours_per_month
    )
    azure = portfolio.azure_portfolio(
        read_documents(spark, azure_source, "azure_resource"), hours_per_month
    )
    return _export_portfolio(
        aws.union(gcp).union(azure),
        output,
        "multicloud_portfolio",
        ("cloud", *portfolio.SIZE_SORT_KEYS),
    )


def get_azure_first_page(
    spark: SparkSession, source: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of Azure portfolio groups, logging a warning if the result is truncated."""
    groups = materialize(
        portfolio.azure_portfolio(read_documents(spark, source, "azure_resource"))
    )
    if groups.rows > page_size:
        log.warning(
            "only the first %d of %d groups are shown; the full export has them all",
            page_size,
            groups.rows,
        )
    return portfolio.get_first_page(groups, page_size)


def get_previous_month_folder(source: str, run_date: date) -> str:
    """Return the `year=/month=` partition path for the month before the run date."""
    return f"{source.rstrip('/')}/{MonthRange.completed(run_date, 1).last:year=%Y/month=%m}/"


def _warn_invalid_documents(documents: DataFrame, source: str, output: str) -> None:
    """Report invalid documents. Landing tables are skipped because theirs were already reported during ingestion."""
    if not is_landed_table(source):
        Output(output).notices(
            "invalid_documents", invalid_documents(documents), "not a JSON object"
        )


def _export_portfolio(
    portfolio_df: DataFrame,
    output: str,
    name: str,
    sort_keys: Sequence[str] = portfolio.SIZE_SORT_KEYS,
) -> DataFrame:
    result = materialize(portfolio_df)
    writer = Output(output)
    writer.csv(name, result.frame, sort_keys, TEMPLATE_HEADERS)
    preview_rows = [
        TEMPLATE_HEADERS.values(),
        *result.frame.orderBy(*sort_keys).take(PREVIEW_LINES - 1),
    ]
    preview = "\n".join(
        ",".join("" if value is None else str(value) for value in row)
        for row in preview_rows
    )
    log.info(
        "wrote %d rows to %s, starting:\n%s", result.rows, writer.path(name), preview
    )
    return result.frame
