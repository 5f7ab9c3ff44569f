"""Queries for the fleet's VM portfolio by region, size and pricing model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs import portfolio as jobs
from fleetmeter.plans import portfolio
from fleetmeter.queries import SNAPSHOT_TIME
from fleetmeter.queries.azure import EXPORT_FILES_PATH
from fleetmeter.sources.csv_files import open_csv
from fleetmeter.sources.tables import load, table_path
from fleetmeter.workspace import run_folder

LEGACY_FOLDER = "aws_legacy"


def aws_portfolio_export(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export last month's EC2 instances and metered hours by zone, size and purchase option."""
    source_path = table_path(data_dir, "aws_usage")
    return jobs.export_aws_portfolio(
        spark, source_path, run_folder(spark, "portfolio"), run_time
    )


def aws_portfolio_default_on_demand(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return last month's EC2 portfolio, defaulting unknown purchase options to On-Demand."""
    return portfolio.aws_portfolio(
        load(spark, data_dir, "aws_usage"), run_time, portfolio.ON_DEMAND
    )


def aws_portfolio_by_region(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return last month's EC2 portfolio aggregated across zones, counting each instance once per region."""
    return portfolio.build_aws_portfolio_by_region(
        load(spark, data_dir, "aws_usage"), run_time
    )


def aws_legacy_portfolio_export(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export last month's EC2 portfolio from legacy reports, in which an ARN marks a reservation."""
    lines_path = table_path(data_dir, "export_lines")
    return jobs.export_aws_legacy_portfolio(
        spark, LEGACY_FOLDER, run_folder(spark, "portfolio"), run_time, lines_path
    )


def aws_legacy_portfolio_a_sizes(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return last month's legacy portfolio for instance families ending in "a", such as m7a."""
    month_folder = jobs.get_previous_month_folder(LEGACY_FOLDER, run_time)
    report_files = open_csv(
        spark, [month_folder], table_path(data_dir, "export_lines"), must_match=False
    )
    return portfolio.build_legacy_portfolio_for_sizes(report_files, "a.")


def gcp_portfolio_export(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export the Compute Engine VMs that were billed last month, at 730 hours each."""
    source_path = table_path(data_dir, "gcp_billing")
    return jobs.export_gcp_portfolio(
        spark, source_path, run_folder(spark, "portfolio"), run_time
    )


def gcp_asset_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Compute Engine VMs of the asset snapshot, for want of a billing export."""
    return jobs.export_gcp_asset_portfolio(
        spark, table_path(data_dir, "resource_docs"), run_folder(spark, "portfolio")
    )


def azure_resource_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standalone Azure VMs in the resource snapshot."""
    return jobs.export_azure_portfolio(
        spark, table_path(data_dir, "resource_docs"), run_folder(spark, "portfolio")
    )


def azure_billing_portfolio(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export last month's billed Azure VMs and their metered hours from the cost exports."""
    lines_path = table_path(data_dir, "export_lines")
    return jobs.export_azure_billing_portfolio(
        spark, EXPORT_FILES_PATH, run_folder(spark, "portfolio"), run_time, lines_path
    )


def azure_portfolio_first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 groups of the Azure portfolio and whether more exist."""
    return jobs.get_azure_first_page(spark, table_path(data_dir, "resource_docs"))


def running_vm_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the GCP and Azure snapshot portfolios, excluding powered-off VMs."""
    resource_docs_df = load(spark, data_dir, "resource_docs")
    gcp_df = portfolio.gcp_asset_portfolio(resource_docs_df, running_only=True)
    return gcp_df.unionByName(
        portfolio.azure_portfolio(resource_docs_df, running_only=True)
    )


def multicloud_portfolio(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export the AWS, GCP and Azure portfolios in one file."""
    source_paths = (
        table_path(data_dir, table)
        for table in ("aws_usage", "gcp_billing", "resource_docs")
    )
    return jobs.export_multicloud_portfolio(
        spark, *source_paths, run_folder(spark, "portfolio"), run_time
    )


def gcp_snapshot_billing_gap(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return VM count differences between the asset snapshot and last month's billing data."""
    billed_df = portfolio.gcp_portfolio(load(spark, data_dir, "gcp_billing"), run_time)
    return portfolio.compare_snapshot_to_billed(
        billed_df, portfolio.gcp_asset_portfolio(load(spark, data_dir, "resource_docs"))
    )
