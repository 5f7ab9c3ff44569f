"""Test that feeds publish each closed window exactly once with no data loss. All rows are synthetic."""

import json
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fleetmeter.errors import JobError
from fleetmeter.jobs.streams import publish_alarm_changes, publish_capacity_errors
from fleetmeter.plans.capacity import CAPACITY_ERROR
from fleetmeter.sinks.appended_table import AppendOnlyTable
from fleetmeter.sources.tables import stream_table
from fleetmeter.streaming.feeds import AlarmChangeFeed, CapacityErrorFeed
from tests.records import sample
from tests.support import rows, utc, write_files, write_parquet

DAY = "2026-02-10T"


def event(
    event_id: int,
    event_time: str,
    arrival_time: str,
    message: str | None = CAPACITY_ERROR,
) -> tuple:
    return (
        event_id,
        utc(DAY + event_time),
        "east",
        None,
        message,
        utc(DAY + arrival_time),
    )


def memory(event_time: str, value: float, arrival_time: str | None = None) -> tuple:
    return sample(
        "i-1",
        "mem_used_percent",
        DAY + event_time,
        value,
        DAY + (arrival_time or event_time),
    )


def test_window_closes_when_event_and_arrival_time_reach_lateness_cutoff(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "logs"
    output = str(tmp_path / "out")
    original_append = AppendOnlyTable.append

    def process_batch(filename: str, *events: tuple) -> list[tuple]:
        write_parquet(source / filename, "api_logs", events)
        published = rows(publish_capacity_errors(spark, str(source), output))
        return [(start.strftime("%H:%M"), *counts) for _, start, *counts in published]

    def fail_on_late_rows(table: AppendOnlyTable, *args) -> None:
        if table.folder.endswith("late"):
            raise OSError("stopped between the two tables")
        original_append(table, *args)

    duplicate = event(1, "10:00", "10:01")
    clock_skewed = event(2, "11:10", "10:02")
    before_cutoff = event(3, "10:29:59", "10:39:59.999999")
    at_cutoff = event(4, "10:20", "10:40")
    assert (
        process_batch("1", duplicate, duplicate, clock_skewed, before_cutoff, at_cutoff)
        == []
    )
    assert process_batch("2", duplicate, event(5, "10:40", "10:40", None)) == [
        ("10:00", 2, 1)
    ]

    delayed_file_event = event(6, "10:10", "10:11")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendOnlyTable, "append", fail_on_late_rows)
        process_batch(
            "3",
            delayed_file_event,
            event(7, "10:45", "11:40"),
            event(8, "11:40", "11:41"),
        )
    assert process_batch("4", at_cutoff) == [
        ("10:00", 2, 2),
        ("10:30", 0, 1),
        ("11:00", 1, 0),
    ]
    assert rows(CapacityErrorFeed(spark, output).feed.read(), "error_count") == [
        (1,),
        (2,),
    ]
    with pytest.raises(JobError, match="new folder"):
        publish_capacity_errors(spark, str(source), output, lateness_seconds=0)


def test_alarm_fires_clears_and_evicts_state(spark, tmp_path):
    source = tmp_path / "samples"
    feed = AlarmChangeFeed(spark, str(tmp_path / "out"))

    def process_batch(filename: str, *samples: tuple) -> int:
        write_parquet(source / filename, "metric_points", samples)
        query = feed.start(stream_table(spark, str(source), "metric_points"))
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert (
        process_batch(
            "1",
            memory("10:00", 90),
            memory("10:05", 70),
            memory("10:09", 100),
            memory("10:10", 80),
        )
        > 0
    )
    assert rows(feed.result()) == []
    unmonitored = sample("i-2", "CPUUtilization", f"{DAY}12:00", 1.0)
    assert (
        process_batch(
            "2",
            memory("10:06", 0, "10:20"),
            memory("10:20", 81),
            memory("10:25", 82),
            unmonitored,
        )
        == 0
    )
    assert rows(feed.result(), "changed_at", "new_state", "metric_value") == [
        (utc(f"{DAY}10:10"), "ALARM", 85.0),
        (utc(f"{DAY}10:15"), "OK", 80.0),
        (utc(f"{DAY}10:30"), "ALARM", 82.0),
        (utc(f"{DAY}10:35"), "OK", None),
    ]
    assert rows(feed.late.read(), "alarm", "metric_value") == [("memory", 0.0)]


def test_custom_rules_match_per_minute_reference_implementation(spark, tmp_path):
    rng, start = Random(0), utc(f"{DAY}08:00")
    sample_keys = [
        (subject, minute)
        for subject in "ab"
        for minute in range(90)
        if rng.random() < 0.9
    ]
    loads = {key: float(rng.randrange(100)) for key in sample_keys}
    rule_params = {"brief": (80, 1), "long": (30, 3), "high": (50, 3)}
    base_rule = {
        "namespace": "AWS/EC2",
        "metric": "CPUUtilization",
        "statistic": "Maximum",
        "period_seconds": 60,
    }
    rules = {
        name: base_rule | {"threshold": threshold, "periods": periods}
        for name, (threshold, periods) in rule_params.items()
    }
    write_files(
        tmp_path,
        {"rules.json": json.dumps(rules), "broken.json": '{"x": {"metric": "y"}}'},
    )
    times = {
        minute: (start + timedelta(minutes=minute)).isoformat() for minute in range(91)
    }
    points = [
        sample(subject, "CPUUtilization", times[minute], load, times[minute])
        for (subject, minute), load in loads.items()
    ]
    source = write_parquet(tmp_path / "samples.parquet", "metric_points", points)

    expected = []
    for name, (threshold, periods) in rule_params.items():
        for subject in "ab":
            state = "OK"
            for minute in range(max(minute for _, minute in loads) - 2):
                breaching = all(
                    loads.get((subject, minute - lag), 0) > threshold
                    for lag in range(periods)
                )
                if state != (state := "ALARM" if breaching else "OK"):
                    expected.append(
                        (
                            name,
                            subject,
                            utc(times[minute + 1]),
                            state,
                            loads.get((subject, minute)),
                        )
                    )
    changes_df = publish_alarm_changes(
        spark, source, f"{tmp_path}/out", f"{tmp_path}/rules.json", lateness_seconds=120
    )
    assert rows(changes_df) == sorted(expected)
    with pytest.raises(JobError, match="cannot read the alarm rules"):
        publish_alarm_changes(
            spark, source, f"{tmp_path}/other", f"{tmp_path}/broken.json"
        )
