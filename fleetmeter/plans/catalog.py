"""Billing period summaries, column profiling and schema merging for landed billing data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, regexp_extract

from fleetmeter.sources.csv_files import CsvFiles

PERIOD_COLUMNS = ("year", "month")
PERIOD_PARTITION_GLOB = "year=[0-9][0-9][0-9][0-9]/month=[0-9][0-9]/"
PROFILE_SCHEMA = "column_name string, files bigint, records bigint, filled bigint, first_period string, last_period string"

_VCPU_HOUR_FACTORS = {"line_item_usage_amount": "amount", "vcpus": "vcpus"}
_PERIOD_PATH_PATTERN = "/year=([0-9]{4})/month=([0-9]{2})/"


def summarize_billing_periods(line_items: DataFrame) -> DataFrame:
    """Return row, line item and account counts and the latest delivery time for each billing period."""
    # A line item belongs to one account, so aggregating by account first avoids a second distinct aggregate,
    # which would duplicate every row before the shuffle.
    account_totals = line_items.groupBy(
        *PERIOD_COLUMNS, "line_item_usage_account_id"
    ).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT line_item_id) AS line_items"),
        expr("max(delivered_at) AS delivered_at"),
    )
    return account_totals.groupBy(*PERIOD_COLUMNS).agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(line_items) AS line_items"),
        expr("count(line_item_usage_account_id) AS accounts"),
        expr("max(delivered_at) AS last_delivered_at"),
    )


def summarize_loaded_periods(line_items: DataFrame) -> DataFrame:
    """Return row counts and vCPU-hours per `delivery` and period, with the usage amount and vCPU column types."""
    dtypes = dict(line_items.dtypes)
    amount, vcpus = (
        col(name) if name in dtypes else lit(None) for name in _VCPU_HOUR_FACTORS
    )
    periods = line_items.groupBy("delivery", *PERIOD_COLUMNS).agg(
        expr("count(*) AS row_count"),
        F.sum(amount.try_cast("double") * vcpus.try_cast("double")).alias("vcpu_hours"),
    )
    type_columns = (
        lit(dtypes.get(name)).cast("string").alias(f"{prefix}_type")
        for name, prefix in _VCPU_HOUR_FACTORS.items()
    )
    return periods.select(
        "delivery",
        *PERIOD_COLUMNS,
        "row_count",
        *type_columns,
        "vcpu_hours",
        expr("string(NULL) AS conflict"),
    )


def summarize_rejected_periods(
    line_items: DataFrame, rejections: DataFrame
) -> DataFrame:
    """Return row counts per rejected `delivery` and period, with the delivery's first conflicting column by name."""
    conflicts = rejections.groupBy("delivery").agg(F.min("column").alias("conflict"))
    return (
        line_items.groupBy("delivery", *PERIOD_COLUMNS)
        .agg(expr("count(*) AS row_count"))
        .join(conflicts, "delivery")
    )


def profile_columns(reports: CsvFiles) -> DataFrame:
    """Return file, record and populated value counts and the first and last period for each CSV header name."""
    counts = _with_period(reports.column_counts()).withColumn(
        "period", concat_ws("-", *PERIOD_COLUMNS)
    )
    return counts.groupBy("column_name").agg(
        expr("count(*) AS files"),
        expr("sum(records) AS records"),
        expr("sum(filled) AS filled"),
        expr("min(period) AS first_period"),
        expr("max(period) AS last_period"),
    )


def build_merged_schema(profile: DataFrame) -> dict[str, str]:
    """Map each column of the merged table to its source header name."""
    return _disambiguate_column_names(
        sorted(name for (name,) in profile.select("column_name").collect())
    )


def apply_merged_schema(reports: CsvFiles, schema: Mapping[str, str]) -> DataFrame:
    """Read all records with the merged schema, adding year and month. Columns missing from a file are null."""
    # Header names may contain any character, so use placeholder names and rename the columns last.
    placeholders = {
        f"column_{index}": [header] for index, header in enumerate(schema.values())
    }
    return (
        _with_period(reports.records(placeholders))
        .selectExpr(*placeholders, *PERIOD_COLUMNS)
        .toDF(*schema, *PERIOD_COLUMNS)
    )


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: regexp_extract("file_path", _PERIOD_PATH_PATTERN, group)
            for group, name in enumerate(PERIOD_COLUMNS, 1)
        }
    )


def _disambiguate_column_names(headers: Iterable[str]) -> dict[str, str]:
    """Append underscores to colliding names, ignoring case because table column names are case-insensitive."""
    used_names = set(PERIOD_COLUMNS)
    schema = {}
    for header in headers:
        name = header or "unnamed"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        schema[name] = header
    return schema
