"""Jobs that export each cloud's long-format vCPU table and run the pipeline from billing data to vendor report."""

import logging
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from fleetmeter.errors import JobError, NoUsableRecordsError
from fleetmeter.functions.machines import GCP_SHARED_CORE_VCPUS
from fleetmeter.jobs.vendor_report import write_report
from fleetmeter.plans import azure_usage, vcpu_files, vcpus
from fleetmeter.plans.vendor_report import VendorReport
from fleetmeter.sinks.output import Output
from fleetmeter.sources.azure_sizes import read_size_entries
from fleetmeter.sources.csv_files import CsvFiles, open_csv
from fleetmeter.sources.tables import read_table
from fleetmeter.workspace import (
    MaterializedResult,
    checkpoint,
    run_concurrently,
    materialize,
)

log = logging.getLogger(__name__)

AWS_FILE = "aws_vcpus"
GCP_FILE = "gcp_vcpus"
AZURE_FILE = "azure_vcpus"


def export_aws_vcpus(
    spark: SparkSession, source: str, output: str, run_date: date
) -> DataFrame:
    """Export twelve months of EC2 vCPUs from line items partitioned by year and month, and build a report."""
    writer = Output(output)
    table = _write_aws_export(spark, source, writer, run_date)
    _try_write_report(spark, writer, AWS_FILE)
    return table


def export_gcp_vcpus(
    spark: SparkSession,
    source: str,
    output: str,
    run_date: date,
    shared_core_vcpus: int = GCP_SHARED_CORE_VCPUS,
) -> DataFrame:
    """Export twelve months of Compute Engine vCPUs from the billing export, and report on them."""
    writer = Output(output)
    table = _write_gcp_export(spark, source, writer, run_date, shared_core_vcpus)
    _try_write_report(spark, writer, GCP_FILE)
    return table


def export_azure_vcpus(
    spark: SparkSession,
    pattern: str,
    output: str,
    sku_list: str | None = None,
    size_map: str | None = None,
    line_table: str | None = None,
) -> DataFrame:
    """Export monthly Azure vCPUs from cost export files, which may have different schemas."""
    writer = Output(output)
    totals = _aggregate_azure_totals(
        open_csv(spark, [pattern], line_table), sku_list, size_map, writer
    )
    if not totals.measures["used"]:
        raise NoUsableRecordsError(
            f"no VM usage with known vCPUs in {pattern}; export the additional info column or give a SKU list"
        )
    return _write_azure_export(totals, writer)


def ingest_azure_exports(
    spark: SparkSession, pattern: str, output: str, line_table: str | None = None
) -> DataFrame:
    """Load Azure cost export files into one table with a common schema."""
    exports = open_csv(spark, [pattern], line_table)
    writer = Output(output)
    write_records = partial(
        writer.table, "azure_records", azure_usage.extract_export_records(exports)
    )
    records, _ = run_concurrently(
        spark,
        write_records,
        partial(warn_of_skipped_files, azure_usage.find_skipped_files(exports), writer),
    )
    return records


def run_multicloud_report(
    spark: SparkSession,
    aws_source: str,
    gcp_source: str,
    azure_pattern: str,
    output: str,
    run_date: date,
    sku_list: str | None = None,
    size_map: str | None = None,
    line_table: str | None = None,
) -> DataFrame:
    """Export vCPUs for all three clouds and build a combined report. The exports are kept if the report fails."""
    writer = Output(output)

    def write_azure() -> None:
        totals = _aggregate_azure_totals(
            open_csv(spark, [azure_pattern], line_table), sku_list, size_map, writer
        )
        if not totals.measures["used"]:
            log.warning(
                "no VM usage with known vCPUs in %s; the report goes without Azure",
                azure_pattern,
            )
        _write_azure_export(totals, writer)

    run_concurrently(
        spark,
        write_azure,
        partial(_write_aws_export, spark, aws_source, writer, run_date),
        partial(
            _write_gcp_export,
            spark,
            gcp_source,
            writer,
            run_date,
            GCP_SHARED_CORE_VCPUS,
        ),
    )
    return _report(spark, writer, "report", AWS_FILE, GCP_FILE, AZURE_FILE).overview()


def warn_of_skipped_files(skipped: DataFrame, folder: Output) -> None:
    """Write a notice for each Azure export file that is missing a date or quantity column."""
    folder.notices("skipped_azure_files", skipped, "file skipped for missing columns")


def _write_aws_export(
    spark: SparkSession, source: str, folder: Output, run_date: date
) -> DataFrame:
    return _write_long_table(
        vcpus.build_aws_vcpu_table(read_table(spark, source, "aws_usage"), run_date),
        folder,
        AWS_FILE,
    )


def _write_gcp_export(
    spark: SparkSession,
    source: str,
    folder: Output,
    run_date: date,
    shared_core_vcpus: int,
) -> DataFrame:
    table = vcpus.build_gcp_vcpu_table(
        read_table(spark, source, "gcp_billing"), run_date, shared_core_vcpus
    )
    return _write_long_table(table, folder, GCP_FILE)


def _write_long_table(table: DataFrame, folder: Output, name: str) -> DataFrame:
    result = checkpoint(table)
    folder.csv(name, result, vcpus.GROUP_KEYS)
    return result


def _write_azure_export(totals: MaterializedResult, folder: Output) -> DataFrame:
    table = azure_usage.build_azure_vcpu_table(totals.frame)
    folder.csv(AZURE_FILE, table, vcpus.GROUP_KEYS)
    return table


def _aggregate_azure_totals(
    exports: CsvFiles, sku_list: str | None, size_map: str | None, folder: Output
) -> MaterializedResult:
    """Aggregate the exports in one pass, report skipped files and log record counts."""
    size_lookup = azure_usage.build_size_lookup(
        read_size_entries(exports.lines.sparkSession, sku_list, size_map)
    )
    totals = materialize(
        azure_usage.aggregate_usage(exports, size_lookup),
        scanned=expr("coalesce(sum(if(skipped IS NULL, records, 0)), 0)"),
        used=expr("coalesce(sum(if(outcome = 'used', records, 0)), 0)"),
        no_vcpus=expr("coalesce(sum(if(outcome = 'no_vcpus', records, 0)), 0)"),
        with_instances=count("vcpus"),
    )
    warn_of_skipped_files(
        totals.frame.filter("skipped IS NOT NULL").select("skipped.*"), folder
    )
    log.info(
        "Azure records: %(scanned)d scanned, %(used)d used, %(no_vcpus)d without vCPUs",
        totals.measures,
    )
    if totals.measures["used"] and not totals.measures["with_instances"]:
        log.warning(
            "no usable Azure record has a resource id, so provisioned vCPUs are unknown"
        )
    return totals


def _report(
    spark: SparkSession, folder: Output, name: str, *long_files: str
) -> VendorReport:
    report = VendorReport.of(
        vcpu_files.filter_usable_records(
            folder.read_csv(spark, long_files, vcpus.LONG_SCHEMA)
        )
    )
    if not report.sums.rows:
        raise NoUsableRecordsError("no exported group has any vCPU-hours")
    write_report(report, Output(folder.path(name)))
    return report


def _try_write_report(spark: SparkSession, folder: Output, long_file: str) -> None:
    """Write the report on a best-effort basis. The export is the expensive step, so a failure here is only logged."""
    try:
        _report(spark, folder, f"{long_file}_report", long_file)
    except (JobError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "no report was built from %s, and any earlier one is stale: %s",
            folder.path(long_file),
            error,
        )
