"""Instance types side by side, by the typical scores of their finished benchmark runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetmeter.operators.ordering import compute_exact_medians
from fleetmeter.plans import benchmark_runs, compression, perf_counters

SCORE_COLUMNS = ("compress", "gflops", "ipc")
REPORT_NAMES = (
    benchmark_runs.RUN_INFO_FILE_NAME,
    benchmark_runs.MATRIX_REPORT_NAME,
    compression.REPORT_NAME,
    perf_counters.REPORT_NAME,
)

_RUN_FOLDER_SQL = r"regexp_replace(object_key, r'[^/]+\z', '') AS run"


def run_scores(objects: DataFrame) -> DataFrame:
    """Join each finished run to the report scores in its folder. A failed or missing report yields a null score."""
    runs = benchmark_runs.filter_finished_runs(
        benchmark_runs.parse_run_info(objects)
    ).selectExpr(_RUN_FOLDER_SQL, "instance")
    logs = compression.summarize_logs(compression.parse_logs(objects))
    matrix_results = benchmark_runs.parse_matrix_results(objects)
    return (
        runs.join(
            logs.selectExpr(
                _RUN_FOLDER_SQL,
                "if(avg_compress > 0, double(avg_compress), NULL) AS compress",
            ),
            "run",
            "left",
        )
        .join(
            matrix_results.selectExpr(
                _RUN_FOLDER_SQL,
                "verdict",
                "if(verdict = 'PASS', gflops, NULL) AS gflops",
            ),
            "run",
            "left",
        )
        .join(
            perf_counters.analyse_runs(objects).selectExpr(_RUN_FOLDER_SQL, "ipc"),
            "run",
            "left",
        )
    )


def scorecard(scores: DataFrame) -> DataFrame:
    """Count runs and failed validations per instance type, with each score's run count and exact median."""
    counts = scores.groupBy("instance").agg(
        expr("count(*) AS runs"),
        expr("count_if(verdict = 'FAIL') AS failed_validations"),
        *(expr(f"count({score}) AS {score}_runs") for score in SCORE_COLUMNS),
    )
    medians = compute_exact_medians(
        scores.unpivot("instance", list(SCORE_COLUMNS), "score", "value"),
        ["instance", "score"],
        "value",
    )
    pivoted_medians = medians.groupBy("instance").agg(
        *(
            expr(f"max(if(score = '{score}', median, NULL)) AS median_{score}")
            for score in SCORE_COLUMNS
        )
    )
    stat_columns = (
        name for score in SCORE_COLUMNS for name in (f"{score}_runs", f"median_{score}")
    )
    return counts.join(pivoted_medians, "instance", "left").select(
        "instance", "runs", "failed_validations", *stat_columns
    )
