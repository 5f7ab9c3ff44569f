"""Tests for how each allowed-lateness threshold affects streaming accuracy. All test data is synthetic."""

from collections import defaultdict
from datetime import timedelta
from random import Random
from statistics import mean

import pytest

from fleetmeter.errors import JobError
from fleetmeter.jobs.streams import publish_alarm_changes, review_alarm_lateness
from fleetmeter.plans.alarms import build_alarm
from fleetmeter.plans.capacity import CAPACITY_ERROR
from fleetmeter.plans.lateness import (
    MAX_LATENESS_THRESHOLDS,
    error_count_completeness,
    judge_alarm_changes,
)
from tests.records import sample
from tests.support import frame, physical_plan, rows, utc, write_parquet

START = utc("2026-02-10T08:00")


def at_minute(minute: int):
    return START + timedelta(minutes=minute)


def metric_sample(
    metric: str,
    event_minute: int,
    value: float,
    arrival_minute: int,
    instance_id: str = "i-1",
) -> tuple:
    return sample(
        instance_id,
        metric,
        at_minute(event_minute).isoformat(),
        value,
        at_minute(arrival_minute).isoformat(),
    )


def test_verdicts_match_reference_implementation(spark):
    rng, lateness_thresholds = Random(0), (0, 2, 7)
    samples = [
        (
            minute,
            float(rng.randrange(100)),
            minute + rng.choice([0, 0, 1, 2, 3, 8, 20]),
            rng.choice("ab"),
        )
        for minute in rng.choices(range(120), k=500)
    ]
    alarms = {
        "spike": build_alarm("AWS/EC2", "CPUUtilization", "Maximum", 80, 60, 1),
        "busy": build_alarm("AWS/EC2", "CPUUtilization", "Average", 40, 120, 3),
    }

    def compute_transitions(name: str, instance_id: str, lateness: int) -> set[tuple]:
        alarm = alarms[name]
        values = defaultdict(list)
        transitions = set()
        was_in_alarm = False
        period_minutes = alarm.period_seconds // 60
        agg = mean if alarm.statistic == "average" else max
        for minute, value, arrival_minute, sample_instance_id in samples:
            if (
                sample_instance_id == instance_id
                and arrival_minute
                < (minute // period_minutes + 1) * period_minutes + lateness
            ):
                values[minute // period_minutes].append(value)
        for period in range(130):
            in_alarm = all(
                agg(values[period - lag] or [0]) > alarm.threshold
                for lag in range(alarm.periods)
            )
            if in_alarm != was_in_alarm:
                transitions.add(
                    ((period + 1) * period_minutes, "ALARM" if in_alarm else "OK")
                )
            was_in_alarm = in_alarm
        return transitions

    expected, max_minute = [], max(minute for minute, *_ in samples)
    for name, instance_id, lateness in (
        (name, instance_id, lateness)
        for name in alarms
        for instance_id in "ab"
        for lateness in lateness_thresholds
    ):
        emitted = compute_transitions(name, instance_id, lateness)
        baseline = compute_transitions(name, instance_id, 999)
        for verdict, transitions in {
            "confirmed": emitted & baseline,
            "spurious": emitted - baseline,
            "missed": baseline - emitted,
        }.items():
            finalized = (
                (at_minute(minute), state)
                for minute, state in transitions
                if minute + lateness <= max_minute
            )
            expected += [
                (60 * lateness, name, instance_id, *transition, verdict)
                for transition in finalized
            ]
    points_df = frame(
        spark,
        "metric_points",
        [metric_sample("CPUUtilization", *point) for point in samples],
    )
    assert {verdict for *_, verdict in expected} == {"confirmed", "spurious", "missed"}
    assert rows(
        judge_alarm_changes(
            points_df,
            alarms,
            [60 * lateness for lateness in reversed(lateness_thresholds)],
        )
    ) == sorted(expected)


def test_lateness_review_matches_published_alarm_changes(spark, tmp_path):
    samples = [
        (0, 90, 0),
        (5, 90, 5),
        (6, 0, 20),
        (30, 90, 30),
        (35, 90, 50),
        (120, 10, 120),
    ]
    source = write_parquet(
        tmp_path / "s.parquet",
        "metric_points",
        [metric_sample("mem_used_percent", *point) for point in samples],
    )
    verdicts_df = review_alarm_lateness(
        spark, source, f"{tmp_path}/review", lateness_choices=[600, 601]
    )
    published_df = publish_alarm_changes(
        spark, source, f"{tmp_path}/feed", lateness_seconds=600
    )
    predicted_df = verdicts_df.filter("lateness_seconds = 600 AND verdict != 'missed'")
    for changes_df in (published_df, predicted_df):
        assert rows(changes_df, "changed_at", "new_state") == [
            (at_minute(10), "ALARM"),
            (at_minute(15), "OK"),
        ]
    counts_df = spark.read.parquet(f"{tmp_path}/review/alarm_lateness")
    assert rows(counts_df) == [("memory", 600, 0, 2, 2), ("memory", 601, 2, 0, 0)]
    plan = physical_plan(judge_alarm_changes(spark.read.parquet(source)))
    assert not any(operator in plan for operator in ("Window", "Join", "Python"))


def test_bitmask_supports_max_number_of_lateness_thresholds(spark):
    samples = [(0, 90, 0), (5, 90, 70), (200, 10, 200)]
    points_df = frame(
        spark,
        "metric_points",
        [metric_sample("mem_used_percent", *point) for point in samples],
    )
    verdicts_df = judge_alarm_changes(
        points_df, choices=range(0, 60 * MAX_LATENESS_THRESHOLDS, 60)
    ).filter("new_state = 'ALARM'")
    assert [verdict for *_, verdict in rows(verdicts_df)] == ["missed"] * (
        MAX_LATENESS_THRESHOLDS - 1
    ) + ["confirmed"]


def test_late_errors_cause_undercounts_in_half_hour_windows(spark):
    errors = [(1, 0, 1), (1, 0, 1), (2, 29, 40), (3, 30, 65), (4, 90, 91)]
    events = [
        (
            event_id,
            at_minute(minute),
            "east",
            None,
            CAPACITY_ERROR,
            at_minute(arrival_minute),
        )
        for event_id, minute, arrival_minute in errors
    ]
    logs_df = frame(
        spark,
        "api_logs",
        [*events, (5, at_minute(125), "west", None, None, at_minute(300))],
    )
    assert rows(error_count_completeness(logs_df, [0, 600, 601])) == [
        ("east", 0, 3, 2, 1, 4, 2),
        ("east", 600, 2, 1, 0, 3, 1),
        ("east", 601, 2, 0, 0, 3, 0),
    ]


@pytest.mark.parametrize(
    ("review", "table"),
    [(judge_alarm_changes, "metric_points"), (error_count_completeness, "api_logs")],
)
def test_handles_empty_input_and_rejects_invalid_thresholds(spark, review, table):
    empty_df = frame(spark, table, [])
    assert rows(review(empty_df)) == []
    for thresholds in ([], [-1, 5], range(MAX_LATENESS_THRESHOLDS + 1)):
        with pytest.raises(JobError, match="latenesses"):
            review(empty_df, choices=thresholds)
