"""Read CSV data as `(file_path, line_no, line_text)` rows, from raw files or the landed table."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fleetmeter.operators.lookup import Lookup
from fleetmeter.sources.tables import source_must_exist
from fleetmeter.workspace import working_table


def path_matches(pattern: str) -> Column:
    """Convert a glob to a `file_path` filter, checking its literal prefix separately for predicate pushdown."""
    path = col("file_path")
    tokens = re.split(r"(\*|\?|\[[^\]]+\])", pattern)
    if pattern.endswith("/") and len(tokens) == 1:
        return path.startswith(pattern)
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    regex = "".join(
        wildcards.get(token, token) if i % 2 else re.escape(token)
        for i, token in enumerate(tokens)
    )
    suffix = "" if pattern.endswith("/") else r"(?:/|\z)"
    return path.startswith(tokens[0]) & path.rlike(rf"\A{regex}{suffix}")


def read_lines(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read plain or compressed files and assign line numbers without shuffling the lines.

    The files are scanned once and staged as Parquet in the working directory. This pins each line's split and
    row ID, which could differ on a second scan, and lets gzip data be processed in parallel. Per-split line
    counts then give the offsets that convert row IDs to line numbers.
    """
    with source_must_exist(", ".join(patterns), "CSV files"):
        raw_df = spark.read.text(list(patterns), recursiveFileLookup=True)
    lines = raw_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "value AS line_text",
    )
    staged_df = working_table(lines, "csv-lines")

    split_keys = ["file_path", "split_start"]
    split_counts = staged_df.groupBy(*split_keys).agg(
        expr("count(*) AS lines"), expr("max(row_id) AS last_id")
    )
    offsets = split_counts.selectExpr(
        *split_keys,
        "sum(lines) OVER (PARTITION BY file_path ORDER BY split_start) - last_id AS shift",
    )
    joined_df = Lookup.measure(offsets).attach(staged_df, split_keys)
    return joined_df.selectExpr("file_path", "row_id + shift AS line_no", "line_text")
