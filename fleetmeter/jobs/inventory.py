"""Jobs for instance inventory, tag maintenance and machine image compatibility checks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.plans import images, inventory
from fleetmeter.sinks.appended_table import AppendOnlyTable
from fleetmeter.sinks.output import Output
from fleetmeter.sources.aws_replies import read_instances
from fleetmeter.sources.documents import read_documents
from fleetmeter.sources.tables import read_table
from fleetmeter.workspace import checkpoint, run_concurrently, materialize

# CSV headers for the compatible and incompatible image reports.
IMAGE_COLUMN_HEADERS = {
    "image_id": "AMI_ID",
    "region": "Region",
    "architecture": "Architecture",
    "platform": "Platform",
    "owner_alias": "Owner",
    "image_name": "Name",
    "compatible_types": "Compatible_Instance_Types",
    "error_message": "Error_Message",
}


def count_running_instances(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write counts of running EC2 instances by type and availability zone, based on AWS Config items."""
    counts = checkpoint(
        inventory.running_counts(read_documents(spark, source, "aws_config"))
    )
    Output(output).csv(
        "running_instances", counts, ["instance_type", "availability_zone"]
    )
    return counts


def flatten_instance_listing(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Flatten the nested JSON pages of an instance listing into a table with one row per instance."""
    pages = read_documents(spark, source, "ec2_page")
    return Output(output).table("listed_instances", inventory.flatten_listing(pages))


def search_instances(
    spark: SparkSession,
    instances: str,
    output: str,
    type_pattern: str | None = None,
    name_pattern: str | None = None,
    states: Sequence[str] = (),
) -> DataFrame:
    """Write the instances that match all the given filters, with their placement and CPU options."""
    instance_filter = inventory.InstanceFilter(type_pattern, name_pattern, states)
    matches = inventory.search_instances(
        read_instances(spark, instances), {"search": instance_filter}
    )
    return Output(output).table("found_instances", matches.drop("search_name"))


def plan_benchmark_hosts(
    spark: SparkSession,
    instances: str,
    output: str,
    instance_types: Sequence[str],
    name_pattern: str,
) -> DataFrame:
    """Write a benchmark host plan per instance type: reuse a pending or running host, or launch a new one."""
    hosts = inventory.find_reusable_hosts(
        read_instances(spark, instances), instance_types, name_pattern
    )
    return Output(output).table("benchmark_hosts", hosts)


def check_tags(spark: SparkSession, instances: str, output: str) -> DataFrame:
    """Write a notice for each instance that lacks the AutoStop tag or has no tag besides its name."""
    return Output(output).table(
        "tag_notices", inventory.audit_tags(read_instances(spark, instances))
    )


def open_tag_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    """Open the tag table, which has one row per instance and tag key. `added` flags tags created by the job."""
    schema = "instance_id string, tag_key string, tag_value string, added boolean"
    return AppendOnlyTable(spark, Output(output).claim(spark, "tags"), schema)


def add_autostop_tags(spark: SparkSession, instances: str, output: str) -> DataFrame:
    """Add missing AutoStop tags to the tag table, with a warning for each one added.

    New instances are first appended with the tags from their listing. Existing tags are never
    updated or rewritten, and the job is idempotent.
    """
    instances_df = read_instances(spark, instances)
    table = open_tag_table(spark, output)
    table.extend(
        inventory.explode_tags(
            instances_df.join(table.read(), "instance_id", "left_anti")
        )
    )

    missing_tags = materialize(
        inventory.find_missing_autostop_tags(instances_df, table.read())
    )
    if missing_tags.rows:
        # Write the warnings first: if the job fails between the two steps, a rerun writes them again.
        warnings_path = f"tag_warnings/batch={table.batch_count() + 1}"
        Output(output).notices(
            warnings_path, missing_tags.frame.drop("added"), "missing tag added"
        )
        table.extend(missing_tags.frame)
    return table.read()


def check_images(spark: SparkSession, probes: str, output: str) -> DataFrame:
    """Write one CSV report of compatible machine images and another of all other images, with reasons."""
    results = checkpoint(
        images.check_image_compatibility(read_table(spark, probes, "image_probes"))
    )
    writer = Output(output)

    def write_report(name: str, report: DataFrame) -> None:
        writer.csv(
            name,
            report,
            ["image_id"],
            {column: IMAGE_COLUMN_HEADERS[column] for column in report.columns},
        )

    run_concurrently(
        spark,
        partial(
            write_report, "compatible_images", images.filter_compatible_images(results)
        ),
        partial(
            write_report,
            "incompatible_images",
            images.filter_incompatible_images(results),
        ),
    )
    return results
