"""Instance inventory counts, searches and tag audits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from fleetmeter.functions.machines import aws_region
from fleetmeter.functions.pairs import deduplicate_by_key, tag_keys, tag_value
from fleetmeter.functions.text import last_path_segment, matches_wildcard
from fleetmeter.sources.documents import mentioning, parse_documents

NAME_TAG = "Name"
AUTOSTOP_TAG = "AutoStop"
INSTANCE_RESOURCE_TYPE = "AWS::EC2::Instance"

_RESERVATIONS_SCHEMA = """array<struct<
    ReservationId: string,
    Instances: array<struct<
        InstanceId: string, InstanceType: string,
        Placement: struct<AvailabilityZone: string>, State: struct<Name: string>>>>>"""


@dataclass(frozen=True)
class InstanceFilter:
    """Search criteria combined with AND. Unset criteria are ignored; `*` in a pattern matches any text."""

    type_pattern: str | None = None
    name_pattern: str | None = None
    states: Sequence[str] = ()

    def finds(self) -> Column:
        condition = col("state").isin(*self.states) if self.states else lit(True)
        for column, pattern in (
            ("instance_type", self.type_pattern),
            ("name", self.name_pattern),
        ):
            if pattern is not None:
                condition &= matches_wildcard(col(column), pattern)
        return condition


def with_region_and_name(instances: DataFrame) -> DataFrame:
    """Add `region` from the availability zone and `name` from the Name tag."""
    return instances.withColumns(
        {
            "region": aws_region(col("availability_zone")),
            "name": tag_value(col("tags"), NAME_TAG),
        }
    )


def search_instances(
    instances: DataFrame, searches: Mapping[str, InstanceFilter]
) -> DataFrame:
    """Run several named searches in one scan, returning one row per search and matching instance."""
    named_instances = instances.withColumn("name", tag_value(col("tags"), NAME_TAG))
    matches = _explode_matching_labels(
        named_instances,
        "search_name",
        {name: search.finds() for name, search in searches.items()},
    )
    return matches.selectExpr(
        "search_name",
        "instance_id",
        "instance_type",
        "state",
        "availability_zone",
        "name",
        "cpu_options.*",
    )


def find_reusable_hosts(
    instances: DataFrame, instance_types: Sequence[str], name_pattern: str
) -> DataFrame:
    """Return each type's first pending or running host matching `name_pattern`, or a `launch` action if none exists."""
    matching_instances = instances.filter(col("instance_type").isin(*instance_types))
    candidates = with_region_and_name(matching_instances).filter(
        InstanceFilter(None, name_pattern, ["pending", "running"]).finds()
    )
    hosts = candidates.select(
        "instance_type", struct("instance_id", "state", "name").alias("host")
    )
    requested_types = instances.sparkSession.range(1).select(
        explode(lit(list(instance_types))).alias("instance_type")
    )
    hosts_by_type = hosts.unionByName(
        requested_types, allowMissingColumns=True
    ).groupBy("instance_type")
    return hosts_by_type.agg(
        expr("count(host) AS candidates"), expr("min(host) AS host")
    ).selectExpr(
        "instance_type",
        "if(candidates > 0, 'reuse', 'launch') AS action",
        "candidates",
        "host.*",
    )


def audit_tags(instances: DataFrame) -> DataFrame:
    """Report instances that are missing the AutoStop tag or have no tags other than Name."""
    keys = tag_keys(col("tags"))
    checks = {
        "missing_autostop": ~array_contains(keys, AUTOSTOP_TAG),
        "untagged": size(array_remove(keys, NAME_TAG)) == 0,
    }
    findings = _explode_matching_labels(
        with_region_and_name(instances), "finding", checks
    )
    return findings.select("instance_id", "finding", "instance_type", "region", "name")


def explode_tags(instances: DataFrame) -> DataFrame:
    """Return one row per instance and tag key, keeping the first value for duplicate keys."""
    tags = instances.select("instance_id", inline(deduplicate_by_key(col("tags"))))
    return tags.selectExpr(
        "instance_id", "key AS tag_key", "value AS tag_value", "false AS added"
    )


def find_missing_autostop_tags(instances: DataFrame, tags: DataFrame) -> DataFrame:
    """Return a new AutoStop tag row for each instance that has none in `tags`, the output of `explode_tags`."""
    autostop_tags = tags.filter(col("tag_key") == AUTOSTOP_TAG)
    return instances.join(autostop_tags, "instance_id", "left_anti").selectExpr(
        "instance_id",
        f"'{AUTOSTOP_TAG}' AS tag_key",
        "'true' AS tag_value",
        "true AS added",
    )


def running_counts(documents: DataFrame) -> DataFrame:
    """Count running instances by type and availability zone from AWS Config configuration items."""
    config_items = parse_documents(
        mentioning(documents, INSTANCE_RESOURCE_TYPE), "aws_config"
    )
    running_instances = config_items.filter(
        f"resourceType = '{INSTANCE_RESOURCE_TYPE}' AND configuration.state.name = 'running'"
    )
    placements = running_instances.selectExpr(
        "configuration.instanceType AS instance_type",
        "availabilityZone AS availability_zone",
    )
    return placements.groupBy("instance_type", "availability_zone").agg(
        expr("count(*) AS instances")
    )


def flatten_listing(documents: DataFrame) -> DataFrame:
    """Flatten EC2 instance listing pages into one row per instance in each reservation."""
    # Casting from a variant turns malformed elements into null and preserves the positions of the others.
    reservation_array = col("Reservations").try_cast(_RESERVATIONS_SCHEMA)
    reservations = parse_documents(documents, "ec2_page").select(
        "doc_id", posexplode(reservation_array).alias("reservation_at", "reservation")
    )
    instances = reservations.selectExpr(
        "doc_id",
        "reservation_at",
        "reservation.ReservationId AS reservation_id",
        "posexplode(reservation.Instances) AS (instance_at, instance)",
    )
    return instances.withColumn(
        "region", aws_region(col("instance.Placement.AvailabilityZone"))
    ).selectExpr(
        "doc_id",
        "reservation_at + 1 AS reservation_pos",
        "instance_at + 1 AS instance_pos",
        "reservation_id",
        "instance.InstanceId AS instance_id",
        "instance.InstanceType AS instance_type",
        "instance.Placement.AvailabilityZone AS availability_zone",
        "region",
        "instance.State.Name AS state",
    )


def list_gcp_instances(documents: DataFrame) -> DataFrame:
    """One row per Compute Engine asset, with the short names of its zone and machine type."""
    assets = parse_documents(documents, "gcp_asset").filter("resource.data IS NOT NULL")
    return assets.select("doc_id", "resource.data.*").select(
        "doc_id",
        "name",
        last_path_segment(col("zone")).alias("zone"),
        last_path_segment(col("machineType")).alias("machine_type"),
        "status",
    )


def list_machines(documents: DataFrame) -> DataFrame:
    """Every Compute Engine asset and every listed EC2 instance, in the fields that both have."""
    gcp_instances = (
        parse_documents(documents, "gcp_asset")
        .select("resource.data.*")
        .select(
            lit("GCP").alias("cloud"),
            col("name").alias("machine"),
            col("status").alias("state"),
            last_path_segment(col("zone")).alias("zone"),
            last_path_segment(col("machineType")).alias("size"),
        )
    )
    ec2_instances = flatten_listing(documents).selectExpr(
        "'AWS' cloud",
        "instance_id machine",
        "state",
        "availability_zone zone",
        "instance_type size",
        "reservation_id",
    )
    return gcp_instances.unionByName(ec2_instances, allowMissingColumns=True)


def _explode_matching_labels(
    df: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in `label_column`."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return df.withColumn(label_column, explode(labels)).dropna(subset=[label_column])
