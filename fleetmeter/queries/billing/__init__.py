"""vCPU usage and CPU vendor queries over AWS and GCP billing data."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmeter.jobs import catalog, vcpu_exports
from fleetmeter.jobs.vcpu_refresh import AwsVcpuStore
from fleetmeter.plans import trends, vcpus
from fleetmeter.queries import ARRIVAL_CUTOFFS, SNAPSHOT_TIME
from fleetmeter.queries.portfolio import LEGACY_FOLDER
from fleetmeter.sources.tables import load, table_path
from fleetmeter.streaming.billing import GcpVcpuStream
from fleetmeter.workspace import run_folder

PREVIOUS_EXPORT_TIME = datetime(2026, 1, 15, tzinfo=UTC)


def aws_vcpu_export(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export twelve months of EC2 vCPU-hours and provisioned vCPUs, and build the report from them."""
    return vcpu_exports.export_aws_vcpus(
        spark, table_path(data_dir, "aws_usage"), run_folder(spark, "vcpus"), run_time
    )


def gcp_vcpu_export(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export twelve months of Compute Engine vCPU-hours and provisioned vCPUs, and build the report on them."""
    source_path = table_path(data_dir, "gcp_billing")
    return vcpu_exports.export_gcp_vcpus(
        spark, source_path, run_folder(spark, "vcpus"), run_time
    )


def aws_usage_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line items into a new catalog table partitioned by billing period, and list the periods."""
    source_path = table_path(data_dir, "aws_usage")
    table_name = f"aws_usage_{uuid4().hex}"
    return catalog.load_aws_usage(
        spark, source_path, run_folder(spark, "catalog"), table_name
    )


def aws_legacy_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy reports with a merged schema, and report each column's completeness."""
    lines_path = table_path(data_dir, "export_lines")
    return catalog.merge_legacy_reports(
        spark, LEGACY_FOLDER, run_folder(spark, "catalog"), lines_path
    )


def aws_vcpu_late_refresh(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    exported_at: datetime = PREVIOUS_EXPORT_TIME,
) -> DataFrame:
    """Store the EC2 vCPU table as of the previous export, then refresh it incrementally with later line items."""
    line_items = load(spark, data_dir, "aws_usage")
    store = AwsVcpuStore(spark, run_folder(spark, "vcpu-refresh"))
    is_new = col("delivered_at") >= exported_at
    store.apply(line_items.filter(~is_new), 1)
    store.apply(line_items.filter(is_new), 2)
    return store.read(run_time)


def gcp_vcpu_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Compute Engine vCPU figures, kept current as the billing rows stream in."""
    stream = GcpVcpuStream(spark, run_folder(spark, "gcp-vcpus"))
    return stream.catch_up(table_path(data_dir, "gcp_billing"), ARRIVAL_CUTOFFS)


def aws_hours_trend(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return monthly EC2 instance hours by instance type and by region, not weighted by vCPUs."""
    return trends.compute_ec2_hours_trend(load(spark, data_dir, "aws_usage"), run_time)


def gcp_core_sku_trend(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Monthly vCPU-hours of each Compute Engine core SKU."""
    return trends.compute_core_sku_trend(load(spark, data_dir, "gcp_billing"), run_time)


def account_vendor_shift(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare each vendor's share of vCPUs per AWS account between the first and last month."""
    return trends.compute_account_vendor_shift(
        load(spark, data_dir, "aws_usage"), run_time
    )


def instance_vendor_moves(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the instances and vCPUs that changed CPU vendor in each month."""
    return trends.count_vendor_transitions(load(spark, data_dir, "aws_usage"), run_time)


def instance_counts_approx(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate distinct EC2 instance counts per region by month, by quarter and for the whole year."""
    return trends.approximate_instance_counts(
        load(spark, data_dir, "aws_usage"), run_time
    )


def vcpu_average_vs_provisioned(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the fraction of each month that the provisioned EC2 vCPUs were running."""
    return trends.compare_average_to_provisioned(
        vcpus.build_aws_vcpu_table(load(spark, data_dir, "aws_usage"), run_time)
    )
