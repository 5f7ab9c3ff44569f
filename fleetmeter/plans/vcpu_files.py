"""Parse and validate long-format vCPU files written by the export jobs or supplied by other teams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from fleetmeter.functions.machines import DEFAULT_VENDOR, VENDORS
from fleetmeter.functions.text import (
    number,
    default_if_empty,
    trimmed,
    truncated_number,
)
from fleetmeter.operators.parsing import evaluate_once
from fleetmeter.plans.vcpus import LONG_COLUMNS
from fleetmeter.sources.csv_files import CsvFiles, absent_columns

REQUIRED_COLUMNS = ("arch", "cloud", "month", "region", "vcpu_hours", "year")


def classify_lines(files: CsvFiles) -> DataFrame:
    """Parse each line and add its file's `missing_columns` and its validation status (`fate`).

    The status is null for headers, empty lines and all lines of files that are missing required columns.
    """
    lines = evaluate_once(
        files.fields({name: [name] for name in LONG_COLUMNS}),
        missing_columns=absent_columns(REQUIRED_COLUMNS),
        hours=number(col("vcpu_hours")),
        year_number=truncated_number(col("year")),
        month_number=truncated_number(col("month")),
    )
    status = expr("""
        CASE WHEN NOT is_record OR missing_columns != '' THEN NULL
             WHEN hours IS NULL OR hours <= 0 THEN 'dropped'
             WHEN year_number BETWEEN 1000 AND 9999 AND month_number BETWEEN 1 AND 12 THEN 'loaded'
             ELSE 'rejected'
        END""")
    return lines.withColumn("fate", status)


def load_records(classified_lines: DataFrame, hours_only: bool = False) -> DataFrame:
    """Clean and cast the valid records. `hours_only` keeps only files without a vcpus column."""
    valid_records = classified_lines.filter("fate = 'loaded'")
    if hours_only:
        valid_records = valid_records.filter("vcpus IS NULL")
    typed_records = valid_records.withColumns(
        {
            "year": expr("int(year_number)"),
            "month": expr("int(month_number)"),
            "vcpu_hours": col("hours"),
            "vcpus": number(col("vcpus")),
        }
    )
    return _with_clean_labels(typed_records).select(
        "file_path", "line_no", *LONG_COLUMNS
    )


def filter_usable_records(long_table: DataFrame) -> DataFrame:
    """Filter an already typed table to positive, finite hours and normalize its labels, as for file input."""
    return _with_clean_labels(
        long_table.filter("vcpu_hours > 0 AND vcpu_hours < double('infinity')")
    )


def rejected_records(classified_lines: DataFrame) -> DataFrame:
    """Return the raw fields of records with positive hours but an invalid year or month."""
    return classified_lines.filter("fate = 'rejected'").select(
        "file_path", "line_no", *LONG_COLUMNS
    )


def refused_files(classified_lines: DataFrame) -> DataFrame:
    """Return the files that are skipped entirely, each with its missing required columns."""
    return (
        classified_lines.filter("missing_columns != ''")
        .select("file_path", "missing_columns")
        .distinct()
    )


def validate_files(classified_lines: DataFrame) -> DataFrame:
    """Report each file's missing required columns and its record counts by validation status."""
    status_counts = (
        expr(f"count_if(fate = '{status}') AS {status}")
        for status in ("dropped", "rejected", "loaded")
    )
    return classified_lines.groupBy("file_path", "missing_columns").agg(
        expr("count(vcpus) > 0 AS has_vcpus_column"),
        expr("count_if(is_record) AS records"),
        *status_counts,
    )


def _with_clean_labels(records: DataFrame) -> DataFrame:
    arch = trimmed(col("arch"))
    return records.withColumns(
        {
            "cloud": trimmed(default_if_empty(col("cloud"), "Unknown")),
            "region": default_if_empty(trimmed(col("region")), "unknown"),
            "arch": when(arch.isin(*VENDORS), arch).otherwise(DEFAULT_VENDOR),
            "family": trimmed(expr("coalesce(family, '')")),
        }
    )
