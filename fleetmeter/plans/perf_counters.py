"""Parse and analyse hardware counter reports from profiled benchmark runs."""

from collections.abc import Mapping
from operator import ge, le

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from fleetmeter.functions.choices import case_when
from fleetmeter.functions.pairs import deduplicate_by_key, get_value_by_key
from fleetmeter.functions.text import (
    INLINE_WHITESPACE_PATTERN,
    LINE_START,
    whole_number,
)
from fleetmeter.operators.parsing import evaluate_once
from fleetmeter.sources.objects import filter_reports_by_name

REPORT_NAME = "perf.txt"

# Counter columns used in the analysis, mapped to their perf event names.
EVENTS = {
    "cycles": "cycles",
    "instructions": "instructions",
    "cache_references": "cache-references",
    "cache_misses": "cache-misses",
    "l1_loads": "L1-dcache-loads",
    "l1_misses": "L1-dcache-load-misses",
    "llc_loads": "LLC-loads",
    "llc_misses": "LLC-load-misses",
    "branches": "branch-instructions",
    "branch_misses": "branch-misses",
    "fp_512": "fp_ops_retired_by_width.pack_512_uops_retired",
    "fp_256": "fp_ops_retired_by_width.pack_256_uops_retired",
    "fp_128": "fp_ops_retired_by_width.pack_128_uops_retired",
    "fp_scalar": "fp_ops_retired_by_width.scalar_uops_retired",
}
OPERATION_EVENTS = {
    "multiply_add": "fp_ops_retired_by_type.vector_mac",
    "multiply": "fp_ops_retired_by_type.vector_mul",
    "add": "fp_ops_retired_by_type.vector_add",
}

# Each grade column maps to its metric, comparison operator, and thresholds for the top three grades.
GRADES = ("Excellent", "Good", "Fair")
WORST_GRADE = "Poor"
GRADING_RULES = {
    "ipc_grade": ("ipc", ge, (2.5, 2.0, 1.5)),
    "cache_grade": ("cache_miss_pct", le, (3, 5, 10)),
    "avx512_grade": ("pct_512", ge, (95, 80, 50)),
}

_COUNTER_LINE_PATTERN = rf"{LINE_START}{INLINE_WHITESPACE_PATTERN}*+([0-9][0-9,]*+|<not supported>|<not counted>){INLINE_WHITESPACE_PATTERN}++(\S++)"


def extract_counter_rows(objects: DataFrame) -> DataFrame:
    """Return one row per report and event, keeping the first occurrence of a duplicate event."""
    counters = deduplicate_by_key(arrays_zip("events", "counts"), "events")
    return _parse_counter_lines(objects).select(
        "object_key", inline(counters).alias("event", "counter_value")
    )


def analyse_runs(objects: DataFrame) -> DataFrame:
    """Compute instructions per cycle, miss rates, and each vector width's share of floating-point operations."""
    counters = _pivot_counters(objects, EVENTS).withColumn(
        "fp_all", expr("fp_512 + fp_256 + fp_128 + fp_scalar")
    )
    return counters.selectExpr(
        "object_key",
        f"{_ratio_sql('instructions', 'cycles', 3)} AS ipc",
        f"{_percentage_sql('cache_misses', 'cache_references', 2)} AS cache_miss_pct",
        f"{_percentage_sql('branch_misses', 'branches', 3)} AS branch_miss_pct",
        f"{_percentage_sql('l1_misses', 'l1_loads', 2)} AS l1_miss_pct",
        f"{_percentage_sql('llc_misses', 'llc_loads', 2)} AS llc_miss_pct",
        "bigint(fp_all) AS total_fp_ops",
        f"{_percentage_sql('fp_512', 'fp_all', 2)} AS pct_512",
        f"{_percentage_sql('fp_256', 'fp_all', 4)} AS pct_256",
        f"{_percentage_sql('fp_128', 'fp_all', 4)} AS pct_128",
        f"{_percentage_sql('fp_scalar', 'fp_all', 6)} AS pct_scalar",
    )


def summarize_operation_types(objects: DataFrame) -> DataFrame:
    """Return each run's vector operation counts by type and the percentage that are fused multiply-adds."""
    counters = _pivot_counters(objects, OPERATION_EVENTS).withColumn(
        "operations", expr(" + ".join(OPERATION_EVENTS))
    )
    counts = (f"bigint({name}) AS {name}_ops" for name in OPERATION_EVENTS)
    return counters.selectExpr(
        "object_key",
        *counts,
        f"{_percentage_sql('multiply_add', 'operations', 2)} AS fused_pct",
    )


def grade_runs(analysis: DataFrame) -> DataFrame:
    """Grade each run on IPC, cache miss rate and AVX-512 usage. A null metric yields a null grade."""
    grades = {}
    for name, (column, compare, thresholds) in GRADING_RULES.items():
        metric = col(column)
        cases = (
            (compare(metric, threshold), grade)
            for threshold, grade in zip(thresholds, GRADES)
        )
        grades[name] = when(metric.isNotNull(), case_when(cases, WORST_GRADE))
    return analysis.withColumns(grades).select("object_key", *grades)


def _parse_counter_lines(objects: DataFrame) -> DataFrame:
    """Parse each report's counter lines into the parallel arrays `events` and `counts`."""
    raw_counts, events = (
        regexp_extract_all("content", lit(_COUNTER_LINE_PATTERN), group)
        for group in (1, 2)
    )
    counts = transform(
        raw_counts, lambda raw_count: whole_number(replace(raw_count, lit(",")))
    )
    return evaluate_once(
        filter_reports_by_name(objects, REPORT_NAME), events=events, counts=counts
    )


def _pivot_counters(objects: DataFrame, events: Mapping[str, str]) -> DataFrame:
    """Pivot counters to one column per event. Uses decimals because counts can be too large for an exact double."""
    event_names = col("events")
    counts = col("counts")
    columns = {
        name: get_value_by_key(event_names, counts, event).cast("decimal(18)")
        for name, event in events.items()
    }
    return evaluate_once(_parse_counter_lines(objects), **columns)


def _ratio_sql(numerator: str, denominator: str, decimals: int, factor: int = 1) -> str:
    """Build SQL for the exact ratio of two counters, truncated to `decimals` decimal places."""
    scaled = f"{numerator} * {factor * 10**decimals}"
    return f"if({denominator} != 0, double(({scaled} - {scaled} % {denominator}) / ({denominator} * {10**decimals})), NULL)"


def _percentage_sql(numerator: str, denominator: str, decimals: int) -> str:
    return _ratio_sql(numerator, denominator, decimals, factor=100)
