"""Derive machine attributes from zone, instance type, machine type and VM size names."""

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    substring,
    substring_index,
    when,
)

from fleetmeter.functions.choices import case_when
from fleetmeter.functions.text import regexp_extract_or_null, default_if_empty

VENDORS = ("Intel", "AMD", "ARM")
DEFAULT_VENDOR = "Intel"

# Per-provider patterns that identify the CPU vendor from a machine type name. The first match wins.
AWS_VENDOR_PATTERNS = {
    "ARM": r"\A(?:a1|[^.]*[0-9][a-z]*g[a-z]*)(?:\.|\z)",
    "AMD": r"\A[^.]*[0-9][a-z]*a[a-z]*(?:\.|\z)",
}
GCP_VENDOR_PATTERNS = {
    "ARM": r"\A(?:t2a|c4a)",
    "AMD": r"\A(?:n2d|c2d|t2d|c3d)",
}
AZURE_VENDOR_PATTERNS = {
    "ARM": r"\A[A-Za-z]+[0-9]+(?:-[0-9]+)?[a-z]*p",
    "AMD": r"\A[A-Za-z]+[0-9]+(?:-[0-9]+)?[a-z]*a",
}
AZURE_TIER = "Standard_"

# Pattern for the vCPU count in a Compute Engine machine type, and the default for types that omit it.
GCP_VCPU_PATTERN = (
    r"-(?:standard|highcpu|highmem|custom|ultramem|megamem|hypermem)-([0-9]+)"
)
GCP_SHARED_CORE_VCPUS = 2


def _classify_vendor(name: Column, patterns: Mapping[str, str]) -> Column:
    return case_when(
        ((name.rlike(pattern), vendor) for vendor, pattern in patterns.items()),
        DEFAULT_VENDOR,
    )


def aws_region(zone: Column) -> Column:
    """Strip the trailing letter from an availability zone to get its region. Null and empty zones are unchanged."""
    ends_with_letter = substring(zone, -1, 1).between("a", "z")
    return when(ends_with_letter, left(zone, length(zone) - 1)).otherwise(zone)


def aws_family(instance_type: Column) -> Column:
    """Extract the instance family, e.g. `m7a` from `m7a.large`."""
    return substring_index(instance_type, ".", 1)


def aws_vendor(type_or_family: Column) -> Column:
    """Infer the CPU vendor from the letters after the generation number: `g` is ARM, `a` is AMD."""
    return _classify_vendor(type_or_family, AWS_VENDOR_PATTERNS)


def gcp_family(machine_type: Column) -> Column:
    """`n2d` for `n2d-standard-8`; `other` for a name without such a prefix."""
    return default_if_empty(regexp_extract(machine_type, r"\A([a-z0-9]+)-", 1), "other")


def gcp_vendor(machine_type: Column) -> Column:
    """Infer the CPU vendor from the machine series."""
    return _classify_vendor(machine_type, GCP_VENDOR_PATTERNS)


def gcp_vcpus(
    machine_type: Column, shared_core_vcpus: int = GCP_SHARED_CORE_VCPUS
) -> Column:
    """The vCPUs that a type states, as the 8 in `n2-custom-8-16384`, or else `shared_core_vcpus`."""
    return coalesce(
        regexp_extract_or_null(machine_type, GCP_VCPU_PATTERN).try_cast("bigint"),
        lit(shared_core_vcpus),
    )


def azure_family(size: Column) -> Column:
    """Extract the VM family, e.g. `D2as` from `Standard_D2as_v5`, or `other` if it is null or empty."""
    return default_if_empty(
        substring_index(replace(size, lit(AZURE_TIER)), "_", 1), "other"
    )


def azure_vendor(size: Column) -> Column:
    """Infer the CPU vendor from the letters after the vCPU count: `p` is ARM, `a` is AMD."""
    return _classify_vendor(replace(size, lit(AZURE_TIER)), AZURE_VENDOR_PATTERNS)


def register_sql_functions(spark: SparkSession) -> None:
    """Register `aws_vendor(name)`, `gcp_vendor(name)` and `azure_vendor(name)` as temporary SQL functions."""
    for function_name, input_expr, patterns in (
        ("aws_vendor", "name", AWS_VENDOR_PATTERNS),
        ("gcp_vendor", "name", GCP_VENDOR_PATTERNS),
        ("azure_vendor", f"replace(name, '{AZURE_TIER}')", AZURE_VENDOR_PATTERNS),
    ):
        when_clauses = " ".join(
            f"WHEN {input_expr} RLIKE r'{pattern}' THEN '{vendor}'"
            for vendor, pattern in patterns.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(name STRING) RETURNS STRING "
            f"RETURN CASE {when_clauses} ELSE '{DEFAULT_VENDOR}' END"
        )
