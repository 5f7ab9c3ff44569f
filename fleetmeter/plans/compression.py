"""Parse and summarize 7-Zip benchmark logs, which report each pass's MIPS ratings on `Avr:` and `Tot:` lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, transform

from fleetmeter.functions.machines import aws_vendor
from fleetmeter.functions.text import (
    INLINE_WHITESPACE_PATTERN,
    LINE_START,
    non_empty,
    whole_number,
)
from fleetmeter.operators.parsing import evaluate_once, with_report_fields
from fleetmeter.sources.objects import filter_reports_by_name

REPORT_NAME = "7zip.txt"

# 1-based field positions of the ratings within a line; the label is field 1.
COMPRESS_FIELD = 4
DECOMPRESS_FIELD = 10


def parse_logs(
    objects: DataFrame, decompress_field: int = DECOMPRESS_FIELD
) -> DataFrame:
    """Return one row per log, with per-pass `compress` and `decompress` rating arrays. Unknown ratings are null."""
    content = col("content")
    logs = with_report_fields(
        filter_reports_by_name(objects, REPORT_NAME),
        content,
        {"instance_type": "Instance Type", "vcpus": "vCPUs"},
    )
    parsed_logs = evaluate_once(
        logs,
        instance_type=non_empty(col("instance_type")),
        vcpus=whole_number(col("vcpus")),
        compress=_extract_ratings(content, "Tot:", COMPRESS_FIELD),
        decompress=_extract_ratings(content, "Avr:", decompress_field),
    )
    return parsed_logs.select(
        "object_key", "instance_type", "vcpus", "compress", "decompress"
    )


def passes(logs: DataFrame) -> DataFrame:
    """Explode logs into one row per pass, pairing compression and decompression ratings by position."""
    return logs.selectExpr(
        "*", "posexplode(compress) AS (position, compress_mips)"
    ).selectExpr(
        "object_key",
        "position + 1 AS run_no",
        "instance_type",
        "vcpus",
        "compress_mips",
        "get(decompress, position) AS decompress_mips",
    )


def summarize_logs(logs: DataFrame) -> DataFrame:
    """Return each log's best and mean ratings. Nulls count as 0 in the mean; a log without passes scores 0."""
    score_exprs = []
    for column in ("compress", "decompress"):
        total_sql = f"aggregate({column}, CAST(0 AS decimal(38)), (total, rating) -> total + coalesce(rating, 0))"
        score_exprs.append(
            f"if(size(compress) = 0, 0, array_max({column})) AS best_{column}"
        )
        score_exprs.append(
            f"if(size(compress) = 0 OR size({column}) = 0, 0, {total_sql} DIV size({column})) AS avg_{column}"
        )
    return logs.selectExpr(
        "object_key", "instance_type", "size(compress) AS runs", *score_exprs
    )


def rank_instance_types(pass_ratings: DataFrame) -> DataFrame:
    """Instance types ranked by their mean compression rating, among types with equally many vCPUs."""
    valid_passes = pass_ratings.filter(
        "instance_type IS NOT NULL AND compress_mips IS NOT NULL AND vcpus > 0"
    )
    type_stats = valid_passes.groupBy("vcpus", "instance_type").agg(
        expr("count(*) AS passes"),
        expr("sum(CAST(compress_mips AS decimal(28))) DIV count(*) AS avg_compress"),
    )
    return type_stats.withColumn("arch", aws_vendor(col("instance_type"))).selectExpr(
        "vcpus",
        "instance_type",
        "arch",
        "passes",
        "avg_compress",
        "avg_compress / vcpus AS mips_per_vcpu",
        "rank() OVER (PARTITION BY vcpus ORDER BY avg_compress DESC) AS speed_rank",
    )


def _extract_ratings(content: Column, label: str, field: int) -> Column:
    """Extract one field from every line starting with `label`; null if it is missing or not a whole number."""
    pattern = rf"{LINE_START}{label}\S*+(?:(?:{INLINE_WHITESPACE_PATTERN}++\S++){{{field - 2}}}{INLINE_WHITESPACE_PATTERN}++(\S++))?"
    return transform(regexp_extract_all(content, lit(pattern), 1), whole_number)
