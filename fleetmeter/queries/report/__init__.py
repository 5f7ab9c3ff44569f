"""Queries for the vendor migration report and its long-format vCPU input files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs import vcpu_exports, vendor_report
from fleetmeter.plans import trends, vcpu_files
from fleetmeter.plans.vendor_report import (
    ACCOUNT_KEYS,
    REGION_KEYS,
    VCPU_COLUMNS,
    VendorReport,
    sum_hours_by_grain,
)
from fleetmeter.queries import SNAPSHOT_TIME
from fleetmeter.queries.azure import EXPORT_FILES_PATH
from fleetmeter.sinks.output import Output
from fleetmeter.sources.csv_files import CsvFiles, open_csv
from fleetmeter.sources.tables import table_path
from fleetmeter.workspace import run_folder

LONG_FILES_PREFIX = "vcpu/"


def multicloud_vcpu_report(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the report from raw AWS, GCP and Azure billing data, and return the monthly results per cloud."""
    return vcpu_exports.run_multicloud_report(
        spark,
        aws_source=table_path(data_dir, "aws_usage"),
        gcp_source=table_path(data_dir, "gcp_billing"),
        azure_pattern=EXPORT_FILES_PATH,
        output=run_folder(spark, "report"),
        run_date=run_time,
        sku_list=table_path(data_dir, "azure_sizes"),
        size_map=table_path(data_dir, "azure_sizes"),
        line_table=table_path(data_dir, "export_lines"),
    )


def vcpu_report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five report tables from the input files and return a summary of each."""
    lines_path = table_path(data_dir, "export_lines")
    return vendor_report.build_vendor_report(
        spark, [LONG_FILES_PREFIX], run_folder(spark, "report"), lines_path
    )


def vcpu_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files as clean, typed records, quarantining invalid ones."""
    return vendor_report.store_vcpu_records(
        _files(spark, data_dir), Output(run_folder(spark, "vcpu-files"))
    )


def vcpu_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's missing columns and its dropped, rejected and loaded record counts."""
    return vcpu_files.validate_files(_load_validated_lines(spark, data_dir))


def vcpu_account_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vCPU-hours, provisioned vCPUs and vendor shares per cloud and month."""
    return _report(spark, data_dir).monthly(ACCOUNT_KEYS)


def vcpu_region_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vCPU-hours, provisioned vCPUs and vendor shares per cloud, region and month."""
    return _report(spark, data_dir).monthly(REGION_KEYS)


def vcpu_account_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vCPU-hours, peak-month vCPUs and vendor shares per cloud and quarter."""
    return _report(spark, data_dir).quarterly(ACCOUNT_KEYS)


def vcpu_region_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vCPU-hours, peak-month vCPUs and vendor shares per cloud, region and quarter."""
    return _report(spark, data_dir).quarterly(REGION_KEYS)


def vcpu_family_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vCPU-hours and provisioned vCPUs at the machine family grain."""
    return _report(spark, data_dir).family_detail()


def vcpu_hours_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's vCPU-hours at all five report grains, as one long-format table for dashboards."""
    return sum_hours_by_grain(
        vcpu_files.load_records(_load_validated_lines(spark, data_dir))
    )


def vcpu_hours_only_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report for files without provisioned vCPUs, with shares based on vCPU-hours."""
    records_df = vcpu_files.load_records(
        _load_validated_lines(spark, data_dir), hours_only=True
    )
    return VendorReport.of(records_df).monthly(ACCOUNT_KEYS).drop(*VCPU_COLUMNS)


def vendor_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each vendor's share of vCPU-hours per cloud region three months ahead."""
    return trends.forecast_vendor_shares(
        vcpu_files.load_records(_load_validated_lines(spark, data_dir))
    )


def _files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return open_csv(
        spark,
        [LONG_FILES_PREFIX],
        table_path(data_dir, "export_lines"),
        must_match=False,
    )


def _load_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return vcpu_files.classify_lines(_files(spark, data_dir))


def _report(spark: SparkSession, data_dir: str) -> VendorReport:
    return VendorReport.of(
        vcpu_files.load_records(_load_validated_lines(spark, data_dir))
    )
