"""Identify late-arriving rows and measure how allowed lateness affects a streaming feed's accuracy.

A higher lateness threshold improves accuracy but adds latency. These backtests use stored rows to compute what a feed
would have published under several thresholds, all in one aggregation, and compare that with a baseline that includes
every row. They assume that rows reached the feed in `received_at` order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    timestamp_seconds,
    when,
)

from fleetmeter.errors import JobError
from fleetmeter.functions.periods import HALF_HOUR_SECONDS, to_period_index
from fleetmeter.plans.alarms import STANDARD_ALARMS, Alarm
from fleetmeter.plans.capacity import mentions_capacity_error

LATENESS_THRESHOLDS = (0, 60, 600, 3600)
# The bitmask is a long with one bit per threshold, followed by one bit for the baseline.
MAX_LATENESS_THRESHOLDS = 62


def effective_arrival_time(event_time: Column, arrival_time: Column) -> Column:
    """Return the earlier of the event time and the arrival time, or null if either is null."""
    return when(event_time <= arrival_time, event_time).when(
        arrival_time < event_time, arrival_time
    )


def period_end_second(event_time: Column, period_seconds: Column | int) -> Column:
    return (to_period_index(event_time, period_seconds) + 1) * period_seconds


def is_on_time(
    arrival_time: Column, end_second: Column, lateness_seconds: Column | int
) -> Column:
    """Check whether a row arrived before its period end plus the allowed lateness. False if `arrival_time` is null."""
    return (arrival_time < timestamp_seconds(end_second + lateness_seconds)).eqNullSafe(
        True
    )


def judge_alarm_changes(
    points: DataFrame,
    alarms: Mapping[str, Alarm] = STANDARD_ALARMS,
    choices: Sequence[int] = LATENESS_THRESHOLDS,
) -> DataFrame:
    """Assign a `verdict` to the alarm state transitions in the periods closed under each `lateness_seconds`.

    A transition is `confirmed` if both the feed and the baseline have it, `spurious` if only the feed does, and
    `missed` if only the baseline does. One shifted by late samples is spurious at the old time and missed at the new.
    """
    choices = _validate_thresholds(choices)
    states = _compute_alarm_states(_find_breaches(points, alarms, choices))
    transitions = states.selectExpr(
        "*",
        "stack(2, 'ALARM', on_now & ~on_before, 'OK', on_before & ~on_now) AS (new_state, seen)",
    )
    comparisons = _explode_closed_periods(
        transitions, points, "ts", choices
    ).selectExpr(
        "*",
        "getbit(seen, choice) = 1 AS published",
        f"getbit(seen, {len(choices)}) = 1 AS stands",
    )
    return comparisons.filter("published OR stands").selectExpr(
        "lateness_seconds",
        "alarm",
        "subject",
        "timestamp_seconds(end_second) AS changed_at",
        "new_state",
        "CASE WHEN NOT stands THEN 'spurious' WHEN published THEN 'confirmed' ELSE 'missed' END AS verdict",
    )


def count_verdicts(transitions: DataFrame) -> DataFrame:
    """Count confirmed, spurious and missed transitions per alarm and lateness threshold."""
    counts = (
        count_if(col("verdict") == verdict).alias(verdict)
        for verdict in ("confirmed", "spurious", "missed")
    )
    return transitions.groupBy("alarm", "lateness_seconds").agg(*counts)


def error_count_completeness(
    logs: DataFrame, choices: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Measure the undercount of capacity errors in closed half-hour bins, per region and `lateness_seconds`.

    Events are deduplicated, and an event is on time if its first delivery was.
    """
    end_second = period_end_second(col("event_time"), HALF_HOUR_SECONDS).alias(
        "end_second"
    )
    deliveries = logs.filter(mentions_capacity_error()).groupBy(
        "region", end_second, "event_id"
    )
    events = deliveries.agg(F.min("received_at").alias("received_at"))
    is_late = ~is_on_time(
        col("received_at"), col("end_second"), col("lateness_seconds")
    )
    closed_period_events = _explode_closed_periods(
        events, logs, "event_time", _validate_thresholds(choices)
    )
    bins = closed_period_events.groupBy("region", "lateness_seconds", "end_second").agg(
        expr("count(*) AS errors"), count_if(is_late).alias("late")
    )
    return bins.groupBy("region", "lateness_seconds").agg(
        expr("count(*) AS bins"),
        expr("count_if(late > 0) AS short_bins"),
        expr("count_if(late = errors) AS unpublished_bins"),
        expr("sum(errors) AS errors"),
        expr("sum(late) AS late_errors"),
    )


def _validate_thresholds(choices: Sequence[int]) -> list[int]:
    thresholds = sorted(set(choices))
    if not 1 <= len(thresholds) <= MAX_LATENESS_THRESHOLDS or thresholds[0] < 0:
        raise JobError(
            f"a review compares from 1 to {MAX_LATENESS_THRESHOLDS} latenesses, none of them negative"
        )
    return thresholds


def _explode_closed_periods(
    periods: DataFrame, source: DataFrame, time_column: str, choices: list[int]
) -> DataFrame:
    """Emit each row once per lateness threshold under which its period is closed; `choice` is the threshold's index."""
    high_watermark = source.agg(
        F.max(effective_arrival_time(col(time_column), col("received_at")))
    ).scalar()
    exploded = periods.select(
        "*", posexplode(lit(choices)).alias("choice", "lateness_seconds")
    )
    return exploded.filter(
        expr("timestamp_seconds(end_second + lateness_seconds)") <= high_watermark
    )


def _find_breaches(
    points: DataFrame, alarms: Mapping[str, Alarm], choices: list[int]
) -> DataFrame:
    """Return breaching periods with a `breached` bitmask: one bit per lateness threshold and one for the baseline."""
    if not alarms:
        raise JobError("a review of alarms needs at least one rule")
    matching_rules = array_compact(
        array(*(alarm.watch(name) for name, alarm in alarms.items()))
    )
    monitored_points = points.filter(
        col("metric_name").isin([alarm.metric.name for alarm in alarms.values()])
    )
    samples = monitored_points.select("*", inline(matching_rules)).withColumns(
        {
            "subject": col("dimension_value"),
            "end_second": period_end_second(col("ts"), col("period_seconds")),
        }
    )

    def encode_breach(bit: int, sample_filter: Column) -> Column:
        value = when(sample_filter, col("metric_value"))
        statistic_value = when(col("statistic") == "average", avg(value)).otherwise(
            F.max(value)
        )
        return when(
            statistic_value > col("threshold"), lit(2**bit).cast("long")
        ).otherwise(0)

    sample_filters = [
        *(
            is_on_time(col("received_at"), col("end_second"), lateness)
            for lateness in choices
        ),
        lit(True),
    ]
    periods = samples.groupBy(
        "alarm",
        "subject",
        "period_seconds",
        "periods",
        "statistic",
        "threshold",
        "end_second",
    )
    bitmask = sum(
        encode_breach(bit, sample_filter)
        for bit, sample_filter in enumerate(sample_filters)
    )
    return periods.agg(bitmask.alias("breached")).filter("breached != 0")


def _compute_alarm_states(breaches: DataFrame) -> DataFrame:
    """Compute alarm state bitmasks at the end of each period (`on_now`) and one period earlier (`on_before`).

    Each breach is exploded to the few periods it affects, which avoids sorting a subject's history in a single task.
    """
    exploded = breaches.selectExpr("*", "explode(sequence(0, periods)) AS age")
    affected_periods = exploded.withColumn(
        "end_second", expr("end_second + bigint(age) * period_seconds")
    )

    def build_state_mask(age_filter: str) -> Column:
        return expr(
            f"if(count_if({age_filter}) = periods, bit_and(breached) FILTER (WHERE {age_filter}), 0L)"
        )

    return affected_periods.groupBy("alarm", "subject", "periods", "end_second").agg(
        build_state_mask("age < periods").alias("on_now"),
        build_state_mask("age > 0").alias("on_before"),
    )
