"""Queries for instance inventory, tags and machine image compatibility."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs import inventory as jobs
from fleetmeter.plans import images, inventory
from fleetmeter.plans.inventory import InstanceFilter
from fleetmeter.sources.tables import load, table_path
from fleetmeter.workspace import run_folder

SAVED_SEARCHES = {
    "running_6a": InstanceFilter(type_pattern="*6a.*", states=["running"]),
    "one_type": InstanceFilter(type_pattern="m6a.2xlarge"),
    "benchmark_hosts": InstanceFilter(
        name_pattern="*benchmark*", states=["pending", "running"]
    ),
}
BENCHMARKED_SIZES = "xlarge 2xlarge 4xlarge 8xlarge 12xlarge 16xlarge 24xlarge 32xlarge 48xlarge metal-48xl".split()


def aws_config_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export running instance counts by type and zone, as a fallback when billing reports are unavailable."""
    return jobs.count_running_instances(
        spark, table_path(data_dir, "resource_docs"), run_folder(spark, "inventory")
    )


def instance_listing_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested listing pages into one row per instance."""
    return inventory.flatten_listing(load(spark, data_dir, "resource_docs"))


def gcp_instance_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Compute Engine VM of the asset snapshot with its zone, machine type and status."""
    return inventory.list_gcp_instances(load(spark, data_dir, "resource_docs"))


def instance_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instances matching each saved search, with their placement and CPU options."""
    return inventory.search_instances(
        load(spark, data_dir, "ec2_instances"), SAVED_SEARCHES
    )


def benchmark_host_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a reusable host for each m7a size to benchmark, or flag that a new one must be launched."""
    instances_path = table_path(data_dir, "ec2_instances")
    instance_types = [f"m7a.{size}" for size in BENCHMARKED_SIZES]
    return jobs.plan_benchmark_hosts(
        spark, instances_path, run_folder(spark, "hosts"), instance_types, "*benchmark*"
    )


def tag_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write notices for instances that have no AutoStop tag or no tags other than their name."""
    return jobs.check_tags(
        spark, table_path(data_dir, "ec2_instances"), run_folder(spark, "tags")
    )


def autostop_tag_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all tags, add AutoStop wherever it is missing, and return the resulting table."""
    return jobs.add_autostop_tags(
        spark, table_path(data_dir, "ec2_instances"), run_folder(spark, "tags")
    )


def image_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all machine images and return the compatible ones with their supported instance types."""
    return images.filter_compatible_images(_run_image_checks(spark, data_dir))


def image_incompatibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all machine images and return the incompatible ones with their launch failure reasons."""
    return images.filter_incompatible_images(_run_image_checks(spark, data_dir))


def _run_image_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.check_images(
        spark, table_path(data_dir, "image_probes"), run_folder(spark, "images")
    )
