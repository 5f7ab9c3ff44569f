"""Parse benchmark run metadata and matrix multiplication results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from fleetmeter.functions.periods import parse_timestamp_with_pattern
from fleetmeter.functions.text import truncated_number, whole_number
from fleetmeter.operators.parsing import evaluate_once, with_report_fields
from fleetmeter.sources.objects import filter_reports_by_name

RUN_INFO_FILE_NAME = "INFO"
MATRIX_REPORT_NAME = "dgemm.txt"

# Output columns mapped to their keys in a run's INFO file.
TEXT_KEYS = {
    "instance": "INSTANCE",
    "region": "REGION",
    "base_os": "BASEOS",
    "kernel": "KERNEL",
    "jvm": "JVM",
    "gc": "GC",
    "heap": "Heap",
    "distribution": "DISTRIB_DESCRIPTION",
}
TYPED_KEYS = {
    "cpus": "CPUS",
    "mem_gb": "MEM",
    "started_at": "DATE",
    "ended_at": "Benchmarks ended at",
    "results": "RESULTS",
}

# Runs that shared a host with other containers store their results under a folder with this prefix.
GROUP_FOLDER = "/GROUP-"

LATEST_COLUMNS = ("instance", "object_key", "ended_at", "jvm", "gc", "heap")


def parse_run_info(objects: DataFrame) -> DataFrame:
    """Parse each INFO file into one row. Runs append to the file, so the last occurrence of a key is used."""
    info_files = filter_reports_by_name(objects, RUN_INFO_FILE_NAME)
    parsed = with_report_fields(
        info_files, col("content"), TEXT_KEYS | TYPED_KEYS, last_wins=True
    )
    typed_columns = {
        "cpus": whole_number(col("cpus")),
        "mem_gb": whole_number(col("mem_gb")),
        "started_at": _parse_run_timestamp(col("started_at")),
        "ended_at": _parse_run_timestamp(col("ended_at")),
        "grouped": expr(f"coalesce(contains(results, '{GROUP_FOLDER}'), false)"),
    }
    text_exprs = (f"nullif({name}, '') AS {name}" for name in TEXT_KEYS)
    return parsed.withColumns(typed_columns).selectExpr(
        "object_key", *text_exprs, *typed_columns
    )


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Return finished runs that did not share their instance."""
    return runs.filter(
        "instance IS NOT NULL AND ended_at IS NOT NULL AND NOT grouped"
    ).select(*LATEST_COLUMNS)


def latest_per_instance(finished: DataFrame) -> DataFrame:
    """Return the latest run by end time for each instance type, breaking ties by the greatest object key."""
    latest = expr(
        "max_by(struct(object_key, ended_at, jvm, gc, heap), struct(ended_at, object_key)) AS latest"
    )
    return finished.groupBy("instance").agg(latest).select("instance", "latest.*")


def parse_matrix_results(objects: DataFrame) -> DataFrame:
    """Compute throughput, memory footprint and validation result for square-matrix DGEMM runs.

    Each multiplication takes 2n^3 operations, and every element of a correct result equals 2n.
    """
    integer_keys = {
        "matrix_size": "Matrix size",
        "iterations": "Total iterations",
        "seconds": "Actual duration",
    }
    parsed = with_report_fields(
        filter_reports_by_name(objects, MATRIX_REPORT_NAME),
        col("content"),
        integer_keys | {"validation": "Validation"},
    )
    runs = evaluate_once(
        parsed,
        **{
            name: whole_number(regexp_extract(name, r"\A\S*", 0))
            for name in integer_keys
        },
        check_value=truncated_number(regexp_extract("validation", r"(?<!\S)\S++\z", 0)),
    )
    return runs.selectExpr(
        "object_key",
        "matrix_size",
        "iterations",
        "if(seconds = 0, 1, seconds) AS elapsed_seconds",
        "2 * pow(matrix_size, 3) * iterations / elapsed_seconds / 1e9 AS gflops",
        "iterations / elapsed_seconds AS iterations_per_second",
        "try_multiply(8 * matrix_size, matrix_size) AS matrix_bytes",
        """CASE WHEN validation IS NULL OR matrix_size IS NULL THEN NULL
                WHEN check_value = 2 * matrix_size THEN 'PASS'
                ELSE 'FAIL'
           END AS verdict""",
    )


def _parse_run_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in `MM-DD-YYYY_hh-mm` format."""
    return parse_timestamp_with_pattern(
        text, r"(\d\d)-(\d\d)-(\d{4})_(\d\d)-(\d\d)", "$3-$1-$2T$4:$5:00Z"
    )
