"""Build the long-format vCPU table for AWS and GCP: one row per month, region, CPU vendor and machine family.

`vcpu_hours` measures consumption. `vcpus` measures provisioned capacity, counting each machine once per
month regardless of how many billing rows it has. Each cloud is therefore aggregated in two stages: first
to one row per machine and month, then by the group keys. The first stage can be reapplied to its own
output, which lets late-arriving data and streaming updates be merged into stored rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from fleetmeter.functions.machines import (
    GCP_SHARED_CORE_VCPUS,
    aws_vendor,
    gcp_family,
    gcp_vcpus,
    gcp_vendor,
)
from fleetmeter.functions.periods import MonthRange
from fleetmeter.plans.billing import get_compute_engine_charges, get_ec2_usage

GROUP_KEYS = ("year", "month", "region", "arch", "family")
LONG_COLUMNS = ("cloud", *GROUP_KEYS, "vcpu_hours", "vcpus")
LONG_SCHEMA = "cloud string, year int, month int, region string, arch string, family string, vcpu_hours double, vcpus bigint"

_AWS_GROUP_KEYS = ("year", "month", "region", "family")
_GCP_MACHINE_KEYS = ("year", "month", "region", "machine_type", "vm_name")


def build_aws_vcpu_table(line_items: DataFrame, run_date: date) -> DataFrame:
    """Build the AWS vCPU table for the twelve completed months before the run date."""
    return aggregate_aws_groups(
        aws_machines(get_aws_usage_rows(line_items, MonthRange.completed(run_date)))
    )


def get_aws_usage_rows(line_items: DataFrame, months: MonthRange) -> DataFrame:
    """Return the instance usage line items for the given months, with `vcpu_hours` added."""
    return get_ec2_usage(line_items, months).withColumn(
        "vcpu_hours", expr("hours * vcpus")
    )


def aws_machines(
    rows: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate usage by instance, month, region and family, taking the maximum vCPUs of a resized instance.

    `by` adds grouping keys and `also` adds aggregate expressions.
    """
    return rows.groupBy(*by, *_AWS_GROUP_KEYS, "resource_id").agg(
        expr("sum(vcpu_hours) AS vcpu_hours"), expr("max(vcpus) AS vcpus"), *also
    )


def aggregate_aws_groups(
    machines: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate per-instance rows into the long-format table, appending any extra keys and aggregates."""
    groups = machines.groupBy(*by, *_AWS_GROUP_KEYS).agg(
        expr("sum(vcpu_hours) AS vcpu_hours"),
        expr("try_cast(round(sum(vcpus)) AS bigint) AS vcpus"),
        *also
    )
    extra_columns = [name for name in groups.columns if name not in LONG_COLUMNS]
    enriched = groups.withColumns(
        {"cloud": lit("AWS"), "arch": aws_vendor(col("family"))}
    )
    return enriched.select(*LONG_COLUMNS, *extra_columns)


def build_gcp_vcpu_table(
    billing: DataFrame, run_date: date, shared_core_vcpus: int = GCP_SHARED_CORE_VCPUS
) -> DataFrame:
    """Build the GCP vCPU table for the twelve completed months before the run date."""
    return aggregate_gcp_groups(
        aggregate_gcp_machines(
            get_gcp_usage_rows(billing, MonthRange.completed(run_date))
        ),
        shared_core_vcpus,
    )


def get_gcp_usage_rows(
    billing: DataFrame, months: MonthRange | None = None
) -> DataFrame:
    """Return all VM charges. Only core SKUs are measured in vCPU-hours; the rest just show that the VM existed."""
    charges = get_compute_engine_charges(billing, months).filter(
        "machine_type IS NOT NULL"
    )
    return charges.fillna({"region": "unknown"}).selectExpr(
        *_GCP_MACHINE_KEYS, "if(contains(lower(sku), 'core'), amount, 0) AS vcpu_hours"
    )


def aggregate_gcp_machines(rows: DataFrame) -> DataFrame:
    """Aggregate usage by VM, machine type, month and region. A resized VM counts once per machine type."""
    return rows.groupBy(*_GCP_MACHINE_KEYS).agg(expr("sum(vcpu_hours) AS vcpu_hours"))


def aggregate_gcp_groups(
    machines: DataFrame,
    shared_core_vcpus: int = GCP_SHARED_CORE_VCPUS,
    counted: Column | None = None,
) -> DataFrame:
    """Aggregate per-VM rows into the long-format table. Types with no vCPU count default to `shared_core_vcpus`.

    If the `counted` predicate is given, machines that do not match it contribute hours but no provisioned vCPUs.
    """
    machine_type = col("machine_type")
    provisioned_vcpus = gcp_vcpus(machine_type, shared_core_vcpus)
    classified = machines.withColumns(
        {
            "arch": gcp_vendor(machine_type),
            "family": gcp_family(machine_type),
            "vcpus": (
                provisioned_vcpus
                if counted is None
                else when(counted, provisioned_vcpus)
            ),
        }
    )
    groups = classified.groupBy(*GROUP_KEYS).agg(
        expr("sum(vcpu_hours) AS vcpu_hours"), expr("sum(vcpus) AS vcpus")
    )
    return groups.selectExpr("'GCP' AS cloud", "*")


def summed_groups(groups: DataFrame) -> DataFrame:
    """Sum partial aggregates covering disjoint machines or hours into a single long-format table."""
    return groups.groupBy("cloud", *GROUP_KEYS).agg(
        expr("sum(vcpu_hours) AS vcpu_hours"), expr("sum(vcpus) AS vcpus")
    )
