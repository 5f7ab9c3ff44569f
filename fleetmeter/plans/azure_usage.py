"""Transform Azure cost export CSVs with mixed schemas into VM usage and the long-format vCPU table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lower,
    nullifzero,
    reverse,
    schema_of_variant,
    struct,
    when,
)

from fleetmeter.functions.machines import azure_family, azure_vendor
from fleetmeter.functions.pairs import get_value_by_key
from fleetmeter.functions.periods import (
    MonthRange,
    extract_date_prefix,
    extract_year_and_month,
)
from fleetmeter.functions.text import (
    integer,
    non_empty,
    number,
    default_if_empty,
    trimmed,
    truncated_number,
)
from fleetmeter.operators.lookup import Lookup
from fleetmeter.operators.parsing import evaluate_once, with_json_object
from fleetmeter.plans.vcpus import GROUP_KEYS
from fleetmeter.sources.csv_files import CsvFiles, absent_columns

# Header aliases for each field in the legacy and FOCUS schemas, in priority order. Matching is case-insensitive.
HEADER_ALIASES = {
    "usage_date": (
        "Date",
        "UsageDateTime",
        "BillingPeriodStartDate",
        "ChargePeriodStart",
    ),
    "category": ("MeterCategory", "x_ServiceCategory"),
    "subcategory": ("MeterSubCategory",),
    "service": ("ConsumedService",),
    "region": ("ResourceLocation", "Region"),
    "quantity": ("Quantity", "UsageQuantity", "ConsumedQuantity"),
    "info": ("AdditionalInfo", "x_SkuDetails"),
    "meter": ("MeterName",),
    "resource_id": ("ResourceId", "InstanceId"),
}
REQUIRED_FIELDS = ("usage_date", "quantity")
PRICING_HEADER_ALIASES = {"pricing": ("PricingModel",)}

# Keys for the VM size and vCPU count in a record's JSON details, in priority order.
SIZE_FIELDS = ("ServiceType", "serviceType")
VCPU_FIELDS = ("VCPUs", "vCPUs", "vCpus")

_HAS_REQUIRED_FIELDS = " AND ".join(f"{field} IS NOT NULL" for field in REQUIRED_FIELDS)
_IS_VM = "coalesce(contains(lower(category), 'virtual machines'), contains(lower(service), 'compute'), true)"
_USAGE_FIELDS = ("category", "service", "region", "info", "resource_id")


def extract_export_records(
    exports: CsvFiles, fields: Sequence[str] = tuple(HEADER_ALIASES)
) -> DataFrame:
    """Return records with their date, quantity and `fields` from all files that have date and quantity columns."""
    return (
        _select_export_fields(exports, fields)
        .filter(f"is_record AND {_HAS_REQUIRED_FIELDS}")
        .drop("is_record")
    )


def find_skipped_files(exports: CsvFiles) -> DataFrame:
    """Return the unusable files and the required fields each one is missing."""
    return exports.lacking(
        {field: HEADER_ALIASES[field] for field in REQUIRED_FIELDS}, ignore_case=True
    )


def build_size_lookup(entries: DataFrame) -> DataFrame:
    """Return one vCPU count per size, preferring the provider's SKU list over the manual map, then the last entry."""
    size_name = col("size_name")
    capabilities = reverse("capabilities")
    sku_vcpus = integer(
        get_value_by_key(capabilities["name"], capabilities["value"], "vCPUs")
    )
    from_sku = expr("origin = 'sku'")
    from_map = expr("origin = 'map'")
    parsed = entries.withColumns(
        {
            "size": when(from_sku, non_empty(size_name)).when(
                from_map, trimmed(size_name)
            ),
            "vcpus": when(from_sku, nullifzero(sku_vcpus)).otherwise(
                truncated_number(col("map_vcpus"))
            ),
        }
    )
    preferred_entry = expr(
        "max_by(struct(vcpus, origin), struct(origin = 'sku', entry_no)) AS winner"
    )
    return (
        parsed.dropna(subset=["size", "vcpus"])
        .groupBy("size")
        .agg(preferred_entry)
        .select("size", "winner.*")
    )


def resolve_usage(exports: CsvFiles, size_lookup: DataFrame) -> DataFrame:
    """Return each record's `outcome`, plus the month, hours, size and vCPUs for `used` records.

    The other outcomes are, in order of precedence, `not_vm`, `bad_date`, `no_quantity` and `no_vcpus`.
    """
    return _mask_unused_values(
        _with_outcome(extract_export_records(exports, _USAGE_FIELDS), size_lookup)
    )


def aggregate_usage(exports: CsvFiles, size_lookup: DataFrame) -> DataFrame:
    """Aggregate usage to one row per vCPU table group and one per rejection outcome, each with a `records` count.

    An instance's vCPU count comes from its last record, ordered by file and line. Each unusable file
    gets a row with a null outcome and a `skipped` struct holding its `file_path` and `missing_columns`.
    """
    skip_details = struct(
        "file_path", absent_columns(REQUIRED_FIELDS).alias("missing_columns")
    )
    lines = _select_export_fields(exports, _USAGE_FIELDS).withColumn(
        "skipped", when(~expr(_HAS_REQUIRED_FIELDS), skip_details)
    )
    validated = _with_outcome(
        lines.filter("is_record OR skipped IS NOT NULL"), size_lookup
    )
    resolved = _mask_unused_values(
        validated.withColumn("outcome", expr("if(skipped IS NULL, outcome, NULL)")),
        "skipped",
    )

    # Hash-aggregate on the raw fields to reduce the row count before classifying or sorting.
    status_cols = ("outcome", "skipped")
    partial_totals = resolved.groupBy(
        *status_cols,
        "year",
        "month",
        "region",
        "size",
        "resource_id",
        "vcpus",
        "file_path",
    ).agg(
        expr("sum(hours * vcpus) AS vcpu_hours"),
        expr("max(line_no) AS last_line"),
        expr("count(*) AS records"),
    )
    classified = partial_totals.withColumns(
        {
            "region": trimmed(default_if_empty(col("region"), "unknown")),
            "arch": azure_vendor(col("size")),
            "family": azure_family(col("size")),
            "instance": lower(trimmed(non_empty(col("resource_id")))),
        }
    )
    sum_aggs = (expr("sum(vcpu_hours) AS vcpu_hours"), expr("sum(records) AS records"))
    instance_totals = classified.groupBy(*status_cols, *GROUP_KEYS, "instance").agg(
        *sum_aggs, expr("max_by(vcpus, struct(file_path, last_line)) AS vcpus")
    )
    return instance_totals.groupBy(*status_cols, *GROUP_KEYS).agg(
        *sum_aggs, expr("try_sum(if(instance IS NULL, NULL, vcpus)) AS vcpus")
    )


def build_azure_vcpu_table(totals: DataFrame) -> DataFrame:
    """Build the long-format vCPU table. `vcpus` is null for groups with no instance IDs."""
    return totals.filter("outcome = 'used'").selectExpr(
        "'Azure' AS cloud", *GROUP_KEYS, "bround(vcpu_hours, 2) AS vcpu_hours", "vcpus"
    )


def audit_files(exports: CsvFiles, size_lookup: DataFrame) -> DataFrame:
    """Return each file's read status and record counts by outcome."""
    lines = _select_export_fields(exports, _USAGE_FIELDS).withColumn(
        "readable", expr(_HAS_REQUIRED_FIELDS)
    )
    resolved = _with_outcome(lines, size_lookup).withColumn(
        "outcome", expr("if(readable AND is_record, outcome, NULL)")
    )
    return resolved.groupBy("file_path").agg(
        expr("if(bool_or(readable), 'read', 'skipped') AS status"),
        expr("count(outcome) AS rows_scanned"),
        expr("count_if(outcome = 'used') AS rows_used"),
        expr("count_if(outcome = 'no_vcpus') AS rows_no_vcpus"),
        expr(
            "count_if(outcome = 'used' AND resource_id != '') > 0 AS has_resource_ids"
        ),
    )


def sum_hours_by_meter(exports: CsvFiles, run_date: date) -> DataFrame:
    """Sum last month's metered VM hours by region and meter."""
    usage = _filter_metered_vms(
        exports, MonthRange.completed(run_date, 1), ["region", "meter"]
    )
    return usage.groupBy("region", "meter").agg(
        expr("sum(hours) AS hours"), expr("count(*) AS records")
    )


def compute_series_trend(exports: CsvFiles, run_date: date) -> DataFrame:
    """Sum metered VM hours by month and machine series over the last twelve completed months."""
    usage = _filter_metered_vms(
        exports, MonthRange.completed(run_date), ["subcategory"]
    )
    series = default_if_empty(col("subcategory"), "unknown").alias("series")
    return (
        usage.groupBy("year", "month", series)
        .agg(expr("sum(hours) AS hours"))
        .filter("hours IS NOT NULL")
    )


def get_last_month_vms(exports: CsvFiles, run_date: date) -> DataFrame:
    """Return last month's VM records, excluding licence charges, with `hours`, `size` and the reported `pricing`."""
    records = extract_export_records(exports, (*_USAGE_FIELDS, "pricing"))
    vm_records = records.filter(
        f"{_IS_VM} AND coalesce(lower(category) = 'virtual machines', true)"
    )
    in_month = MonthRange.completed(run_date, 1).hold_month(col("year"), col("month"))
    return _with_size_and_vcpus(
        _with_month_and_hours(vm_records).filter(in_month), col("info")
    )


def _select_export_fields(exports: CsvFiles, fields: Sequence[str]) -> DataFrame:
    selected_aliases = {
        field: aliases
        for field, aliases in (HEADER_ALIASES | PRICING_HEADER_ALIASES).items()
        if field in (*REQUIRED_FIELDS, *fields)
    }
    return exports.fields(selected_aliases, ignore_case=True)


def _mask_unused_values(records: DataFrame, *extra_cols: str) -> DataFrame:
    usage_cols = ("year", "month", "hours", "size", "vcpus", "region", "resource_id")
    masked_exprs = (
        f"if(outcome = 'used', {name}, NULL) AS {name}" for name in usage_cols
    )
    return records.selectExpr(
        "file_path", "line_no", "outcome", *masked_exprs, *extra_cols
    )


def _with_month_and_hours(records: DataFrame) -> DataFrame:
    with_date = evaluate_once(
        records, usage_date=extract_date_prefix(col("usage_date"))
    )
    year, month = extract_year_and_month(col("usage_date"))
    return evaluate_once(
        with_date, year=year, month=month, hours=number(col("quantity"))
    )


def _filter_metered_vms(
    exports: CsvFiles, months: MonthRange, fields: Sequence[str]
) -> DataFrame:
    records = extract_export_records(exports, ["category", *fields]).filter(
        "category = 'Virtual Machines'"
    )
    return _with_month_and_hours(records).filter(
        months.hold_month(col("year"), col("month"))
    )


def _with_outcome(records: DataFrame, size_lookup: DataFrame) -> DataFrame:
    rejection_reason = expr(f"""
        CASE WHEN NOT {_IS_VM} THEN 'not_vm'
             WHEN year IS NULL THEN 'bad_date'
             WHEN hours IS NULL OR hours <= 0 THEN 'no_quantity'
        END""")
    validated = _with_month_and_hours(records).withColumn("outcome", rejection_reason)
    with_details = _with_size_and_vcpus(
        validated, expr("if(outcome IS NULL, info, NULL)")
    )
    enriched = Lookup.measure(
        size_lookup.selectExpr("size", "vcpus AS listed_vcpus")
    ).attach(with_details, ["size"], "left")
    return enriched.withColumn(
        "vcpus", expr("coalesce(vcpus, listed_vcpus)")
    ).withColumn(
        "outcome", expr("coalesce(outcome, if(vcpus != 0, 'used', 'no_vcpus'))")
    )


def _with_size_and_vcpus(records: DataFrame, info: Column) -> DataFrame:
    """Extract `size` and `vcpus` from the JSON details, handling exports that quote the JSON twice."""
    unquoted_json = expr(
        """if(json LIKE '"%"', replace(substr(json, 2, length(json) - 2), '""', '"'), json)"""
    )
    schema = ", ".join(f"{field} variant" for field in SIZE_FIELDS + VCPU_FIELDS)
    parsed = with_json_object(
        records.withColumn("json", trimmed(info)), "details", unquoted_json, schema
    )

    # Spark resolves names case-insensitively, so rename the fields by position to disambiguate them.
    size_fields = [f"size_{i}" for i in range(len(SIZE_FIELDS))]
    count_fields = [f"count_{i}" for i in range(len(VCPU_FIELDS))]
    positional_details = col("details").cast(
        f"struct<{', '.join(f'{name}: variant' for name in size_fields + count_fields)}>"
    )
    renamed = parsed.withColumn("details", positional_details)
    # A zero under the last vCPU key is preserved, which prevents the fallback to the size lookup.
    last_count = col("details")[count_fields[-1]]
    extracted = evaluate_once(
        renamed,
        size=_coalesce_details(size_fields),
        vcpus=coalesce(_coalesce_details(count_fields), last_count),
    )

    vcpus_text = col("vcpus").cast("string")
    truncated = when(
        schema_of_variant("vcpus") != "STRING", truncated_number(vcpus_text)
    )
    return extracted.withColumns(
        {
            "size": col("size").cast("string"),
            "vcpus": coalesce(integer(vcpus_text), truncated),
        }
    )


def _coalesce_details(fields: Sequence[str]) -> Column:
    """Return the first of the given `details` fields that is not null, an empty string or numeric zero."""
    return expr(f"""
        get(filter(array({', '.join(f'details.{field}' for field in fields)}), detail ->
            string(detail) NOT IN ('', '0', '0.0', '-0.0')
            OR (string(detail) != '' AND schema_of_variant(detail) = 'STRING')), 0)""")
