"""Parse and aggregate CPU probe output from stepped load tests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, get, lit, split, when

from fleetmeter.functions.periods import iso_time
from fleetmeter.functions.text import DECIMAL_PATTERN, integer, words
from fleetmeter.operators.parsing import evaluate_once

# The fields of a probe line, in order.
SAMPLE_FIELDS = ("avg_mhz", "busy_pct", "busy_mhz", "poll_pct", "c1_pct", "c2_pct")

# The published metric name and unit for each reading.
METRICS = {
    "avg_mhz": ("AverageMHz", "None"),
    "busy_pct": ("Busy%", "Percent"),
    "busy_mhz": ("CPUFrequency", "None"),
    "poll_pct": ("POLL_Percent", "Percent"),
    "c1_pct": ("C1_Percent", "Percent"),
    "c2_pct": ("C2_Percent", "Percent"),
    "hogs": ("ActiveCPUHogs", "Count"),
}

# The readings that the dashboard averages, keyed by period length in seconds.
DASHBOARD_METRICS_BY_PERIOD = {
    30: ("avg_mhz", "busy_pct", "busy_mhz"),
    1: ("avg_mhz", "poll_pct", "c1_pct", "c2_pct", "hogs"),
}

LOAD_STEPS = 10

_SAMPLE_LINE_PATTERN = (
    rf"\A(?=[0-9])(?:{DECIMAL_PATTERN}(?:\s++|\z)){{{len(SAMPLE_FIELDS)}}}"
)


def parse_probe_text(raw_lines: DataFrame) -> DataFrame:
    """Parse each tab-delimited `value` into instance ID, ISO 8601 time, load process count, max CPUs and probe line.

    A row is `complete` if all five fields are present. Any additional tabs are preserved in the probe line.
    """
    instance, time, hogs, max_cpus, line = (get("parts", index) for index in range(5))
    parsed = evaluate_once(
        evaluate_once(raw_lines, parts=split("value", "\t", 5)),
        instance_id=instance,
        ts=iso_time(time),
        line_text=line,
        hogs=integer(hogs).try_cast("int"),
        max_cpus=integer(max_cpus).try_cast("int"),
    )
    is_complete_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in ("ts", "line_text", "hogs", "max_cpus")
    )
    return parsed.drop("parts").withColumn("complete", expr(is_complete_sql))


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse lines that start with six numbers into sample columns, filtering out headers and warnings."""
    return _with_readings(lines).filter("is_sample").drop("line_text", "is_sample")


def count_lines_by_status(lines: DataFrame) -> DataFrame:
    """Count valid samples, malformed samples and ignored lines per instance."""
    classified = _with_readings(lines).withColumn(
        "is_numeric", col("line_text").rlike(r"\A[0-9]")
    )
    return classified.groupBy("instance_id").agg(
        expr("count(*) AS lines"),
        expr("count_if(is_sample) AS samples"),
        expr("count_if(is_numeric AND NOT is_sample) AS malformed"),
        expr("count_if(NOT is_numeric) AS ignored"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        *(
            expr(f"avg({name}) FILTER (WHERE is_sample) AS avg_{name}")
            for name in ("busy_pct", "busy_mhz")
        ),
    )


def unpivot_metrics(samples: DataFrame) -> DataFrame:
    """Unpivot each sample into seven rows, one per published metric."""
    stack_args = ", ".join(
        f"'{name}', double({reading}), '{unit}'"
        for reading, (name, unit) in METRICS.items()
    )
    stack_sql = (
        f"stack({len(METRICS)}, {stack_args}) AS (metric_name, metric_value, unit)"
    )
    return samples.selectExpr("instance_id", "ts", stack_sql)


def to_sample_averages(samples: DataFrame) -> DataFrame:
    """Convert samples to the period averages schema, with one row per sample and dashboard period."""
    periods = samples.withColumn(
        "period_seconds", explode(lit(list(DASHBOARD_METRICS_BY_PERIOD)))
    )
    return periods.selectExpr(
        "instance_id",
        "period_seconds",
        "timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), period_seconds)) AS period_start",
        "1L AS samples",
        *(f"double({reading}) AS {reading}" for reading in METRICS),
    )


def merge_period_averages(averages: DataFrame) -> DataFrame:
    """Merge the averages for each instance and period, weighted by sample count."""
    return averages.groupBy("instance_id", "period_seconds", "period_start").agg(
        expr("sum(samples) AS samples"),
        *(
            expr(f"sum({reading} * samples) / sum(samples) AS {reading}")
            for reading in METRICS
        ),
    )


def build_dashboard_series(averages: DataFrame) -> DataFrame:
    """Unpivot each period's averages into one row per metric that the dashboard shows for that period length."""

    def metric_structs_sql(readings: tuple[str, ...]) -> str:
        return ", ".join(
            f"struct('{METRICS[name][0]}' AS metric_name, {name} AS average)"
            for name in readings
        )

    when_clauses = " ".join(
        f"WHEN {seconds} THEN array({metric_structs_sql(readings)})"
        for seconds, readings in DASHBOARD_METRICS_BY_PERIOD.items()
    )
    return averages.selectExpr(
        "*", f"inline(CASE period_seconds {when_clauses} END)"
    ).select(
        "instance_id",
        "metric_name",
        "period_seconds",
        "period_start",
        "samples",
        "average",
    )


def profile_load_steps(samples: DataFrame, instances: DataFrame) -> DataFrame:
    """Compute average load, clock frequency and C2 (deep sleep) residency per instance type and load step."""
    metric_columns = ("busy_pct", "busy_mhz", "c2_pct")
    # Pre-aggregate to a few rows per instance so that a high-volume instance cannot skew the join.
    load_totals = samples.groupBy("instance_id", "max_cpus", "hogs").agg(
        expr("count(*) AS samples"),
        *(expr(f"sum({name}) AS {name}") for name in metric_columns),
    )
    step_loads_sql = f"transform(sequence(0L, {LOAD_STEPS}), step -> floor(max_cpus * step / {LOAD_STEPS}))"
    with_load_step = evaluate_once(
        load_totals, load_step=expr(f"int(array_position({step_loads_sql}, hogs)) - 1")
    )
    with_instance_type = with_load_step.filter("load_step >= 0").join(
        instances, "instance_id", "left"
    )
    return (
        with_instance_type.fillna({"instance_type": "unknown"})
        .groupBy("instance_type", "load_step")
        .agg(
            expr("sum(samples) AS samples"),
            *(
                expr(f"sum({name}) / sum(samples) AS avg_{name}")
                for name in metric_columns
            ),
        )
    )


def fit_frequency_by_load(samples: DataFrame, min_samples: int = 10) -> DataFrame:
    """Fit a least-squares regression of clock frequency on load per instance, and evaluate it at 0% and 100% load."""
    regression_stats = samples.groupBy("instance_id").agg(
        expr("count(*) AS samples"),
        expr("min(busy_pct) < max(busy_pct) AS load_varies"),
        expr("regr_intercept(busy_mhz, busy_pct) AS idle_mhz"),
        expr("regr_slope(busy_mhz, busy_pct) AS slope"),
        expr("var_pop(busy_mhz) AS variance"),
        expr("covar_pop(busy_mhz, busy_pct) AS covariance"),
    )
    return regression_stats.filter(
        col("load_varies") & (col("samples") >= min_samples)
    ).selectExpr(
        "instance_id",
        "samples",
        "idle_mhz",
        "idle_mhz + 100 * slope AS full_load_mhz",
        "sqrt(greatest(variance - slope * covariance, 0)) AS rmse",
    )


def _with_readings(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    tokenized = lines.withColumn(
        "fields", when(text.rlike(_SAMPLE_LINE_PATTERN), words(text))
    )
    readings = {
        name: expr(f"try_cast(get(fields, {index}) AS double)")
        for index, name in enumerate(SAMPLE_FIELDS)
    }
    is_finite_sql = f"greatest({', '.join(f'abs({name})' for name in SAMPLE_FIELDS)}) < double('infinity')"
    return (
        evaluate_once(tokenized, **readings)
        .drop("fields")
        .withColumn("is_sample", expr(f"({is_finite_sql}) IS TRUE"))
    )
