"""VM usage queries over Azure cost export files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs import vcpu_exports
from fleetmeter.plans import azure_usage
from fleetmeter.queries import SNAPSHOT_TIME
from fleetmeter.sinks.output import Output
from fleetmeter.sources.csv_files import CsvFiles, open_csv
from fleetmeter.sources.tables import load, table_path
from fleetmeter.workspace import run_folder

EXPORT_FILES_PATH = "azure/"


def azure_vcpu_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly Azure vCPU-hours and provisioned vCPUs by region, CPU vendor and family."""
    sizes_path = table_path(data_dir, "azure_sizes")
    lines_path = table_path(data_dir, "export_lines")
    return vcpu_exports.export_azure_vcpus(
        spark,
        EXPORT_FILES_PATH,
        run_folder(spark, "vcpus"),
        sizes_path,
        sizes_path,
        lines_path,
    )


def azure_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export files into a common schema, with a warning for each skipped file."""
    exports = _open_exports(spark, data_dir)
    vcpu_exports.warn_of_skipped_files(
        azure_usage.find_skipped_files(exports),
        Output(run_folder(spark, "azure-ingest")),
    )
    return azure_usage.extract_export_records(exports)


def azure_size_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vCPU count per Azure VM size from the provider's SKU list, falling back to the manual mapping."""
    return azure_usage.build_size_lookup(load(spark, data_dir, "azure_sizes"))


def azure_usage_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each export record to its month, hours, size and vCPUs, or the reason it is not valid VM usage."""
    resolved = azure_usage.resolve_usage(
        _open_exports(spark, data_dir), azure_size_lookup(spark, data_dir)
    )
    return resolved.drop("region", "resource_id")


def azure_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file was read and how many of its records were used."""
    return azure_usage.audit_files(
        _open_exports(spark, data_dir), azure_size_lookup(spark, data_dir)
    )


def azure_hours_by_meter(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Sum last month's metered VM hours by region and meter, for reconciliation with the snapshot estimate."""
    return azure_usage.sum_hours_by_meter(_open_exports(spark, data_dir), run_time)


def azure_series_trend(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return twelve months of VM hours by machine series."""
    return azure_usage.compute_series_trend(_open_exports(spark, data_dir), run_time)


def _open_exports(spark: SparkSession, data_dir: str) -> CsvFiles:
    return open_csv(
        spark,
        [EXPORT_FILES_PATH],
        table_path(data_dir, "export_lines"),
        must_match=False,
    )
