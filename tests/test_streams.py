"""Test that streams count each row exactly once, regardless of batching, late data and restarts."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fleetmeter.errors import JobError
from fleetmeter.jobs.streams import STREAMS, run_stream
from fleetmeter.plans.alarms import HIGH_MEMORY_ALARM
from fleetmeter.queries.registry import duckdb_sql
from fleetmeter.sinks.stored_table import BatchId
from fleetmeter.sources.tables import stream_table, table_path
from fleetmeter.streaming.metrics import (
    AlarmEpisodeStream,
    DailyPeakStream,
    IdleWindowStream,
)
from fleetmeter.streaming.telemetry import DashboardStream
from tests.awkward_data import EdgeCaseGenerator
from tests.records import gcp_charge
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    frame,
    rows,
    utc,
    write_parquet,
)

MIDNIGHT = utc("2026-02-10")

EQUIVALENT_QUERIES = {
    "gcp-vcpus": "gcp_vcpu_stream",
    "capacity-errors": "capacity_error_stream",
    "daily-peaks": "instance_peak_stream",
    "idle-windows": "idle_window_stream",
    "memory-alarm": "memory_alarm_stream",
    "capacity-alarm": "scaling_group_alarm_stream",
    "probe-metrics": "telemetry_publish_stream",
    "probe-dashboard": "telemetry_dashboard_stream",
}


def points(metric: str, values_by_minute: dict[int, float]) -> list[tuple]:
    namespace = "CWAgent" if metric.startswith("mem_") else "AWS/EC2"
    return [
        (
            "i-1",
            "InstanceId",
            namespace,
            metric,
            MIDNIGHT + timedelta(minutes=minute),
            value,
            MIDNIGHT,
        )
        for minute, value in values_by_minute.items()
    ]


def probe_line(frequency_mhz: int, event_time=MIDNIGHT, received=MIDNIGHT) -> tuple:
    return ("i-1", event_time, f"{frequency_mhz} 1 1 1 1 1", 0, 8, received)


def feed(stream, batch_number: int, records: list[tuple]):
    stream.apply(
        stream.prepare(frame(stream.spark, stream.source_table, records)),
        BatchId(batch_number),
    )
    return stream.result()


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_after_restart_is_idempotent(spark, tmp_path, name):
    output = tmp_path / "out"
    table = STREAMS[name](spark, str(output)).source_table
    records = getattr(EdgeCaseGenerator(2), table)()
    source = tmp_path / f"{table}.parquet"
    Random(2).shuffle(records)

    write_parquet(source / "0.parquet", table, records[::2])
    run_stream(spark, name, str(source), str(output))
    # Delete the commit marker to simulate a crash between writing the batch and committing it.
    for marker in (output / "progress/stretch-0/commits").iterdir():
        marker.unlink()
    write_parquet(source / "1.parquet", table, records[1::2])
    result = run_stream(spark, name, str(source), str(output))

    assert_same_rows(
        result,
        connect_duckdb(str(tmp_path))
        .sql(duckdb_sql(EQUIVALENT_QUERIES[name]))
        .to_arrow_table(),
    )


def test_stream_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    write_parquet(
        source / "0.parquet",
        "metric_points",
        points("CPUUtilization", dict.fromkeys(range(0, 120, 30), 1.0)),
    )
    failing_stream = IdleWindowStream(spark, output)
    monkeypatch.setattr(failing_stream.windows, "replace", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        failing_stream.start(
            stream_table(spark, str(source), "metric_points")
        ).awaitTermination()
    run_stream(spark, "idle-windows", str(source), output, snapshot=True)
    assert rows(spark.read.parquet(f"{output}/snapshot")) == [("i-1", MIDNIGHT, 4, 1.0)]


@pytest.mark.parametrize("files", [1, 21, 22])
def test_catch_up_runs_multiple_batches_resumes_and_discovers_new_files(
    spark, tmp_path, files
):
    def write_source_file(file_index: int) -> None:
        lines = [
            probe_line(100, received=MIDNIGHT + timedelta(seconds=delay))
            for delay in (-1, 0)
        ]
        write_parquet(
            tmp_path / f"telemetry_lines.parquet/{file_index}.parquet",
            "telemetry_lines",
            lines,
        )

    def run_and_count_samples() -> set[tuple]:
        stream = DashboardStream(spark, str(tmp_path / "out"))
        return set(
            rows(
                stream.catch_up(
                    table_path(str(tmp_path), "telemetry_lines"), [MIDNIGHT]
                ),
                "samples",
            )
        )

    for file_index in range(files):
        write_source_file(file_index)
    assert run_and_count_samples() == run_and_count_samples() == {(2 * files,)}
    assert len(list(tmp_path.glob("out/averages/batch=*"))) == 2
    write_source_file(files)
    assert run_and_count_samples() == {(2 * files + 2,)}


def test_catch_up_limits_batch_bytes_and_rejects_changed_cutoffs(spark, tmp_path):
    records = EdgeCaseGenerator(3).metric_points()
    source = table_path(str(tmp_path), "metric_points")
    for file_index in range(3):
        write_parquet(
            tmp_path / f"metric_points.parquet/{file_index}.parquet",
            "metric_points",
            records[file_index::3],
        )
    stream = DailyPeakStream(spark, str(tmp_path / "out"))
    expected = (
        connect_duckdb(str(tmp_path))
        .sql(duckdb_sql("instance_peak_stream"))
        .to_arrow_table()
    )
    assert_same_rows(stream.catch_up(source, batch_bytes=1), expected)
    assert stream.peaks.version.number == 3
    with pytest.raises(JobError, match="new folder"):
        stream.catch_up(source, [MIDNIGHT])


def test_dashboard_is_append_only_and_merges_periods_on_read(spark, tmp_path):
    source = str(tmp_path / "in")
    output = tmp_path / "out"
    initial_lines = [
        probe_line(100, MIDNIGHT + timedelta(minutes=minute)) for minute in range(100)
    ]
    write_parquet(tmp_path / "in/0.parquet", "telemetry_lines", initial_lines)
    run_stream(spark, "probe-dashboard", source, str(output))
    write_parquet(tmp_path / "in/1.parquet", "telemetry_lines", [probe_line(300)])
    with pytest.raises(JobError):
        run_stream(
            spark, "probe-dashboard", source, str(output), partition_seconds=3_600
        )

    result = run_stream(spark, "probe-dashboard", source, str(output))
    updated = result.filter("metric_name = 'AverageMHz' AND average != 100")
    assert rows(updated, "period_seconds", "samples", "average") == [
        (1, 2, 200.0),
        (30, 2, 200.0),
    ]
    assert spark.read.parquet(f"{output}/averages").count() == 2 * (
        len(initial_lines) + 1
    )


@pytest.mark.parametrize("partition_seconds", [3_600, 86_400])
def test_late_spike_retracts_idle_windows_in_earlier_partitions(
    spark, tmp_path, partition_seconds
):
    stream = IdleWindowStream(spark, str(tmp_path), partition_seconds=partition_seconds)
    assert (
        rows(feed(stream, 0, points("CPUUtilization", {-120: 1.0, -90: 2.0, -60: 1.0})))
        == []
    )
    idle_windows = feed(stream, 1, points("CPUUtilization", {-30: 1.0, 0: 1.0}))
    assert rows(idle_windows, "window_start") == [
        (utc("2026-02-09T22:00"),),
        (utc("2026-02-09T22:30"),),
    ]
    assert rows(
        feed(stream, 2, points("CPUUtilization", {10: 2.5})), "window_start"
    ) == [(utc("2026-02-09T22:00"),)]


def test_late_samples_merge_split_and_remove_episodes(spark, tmp_path):
    stream = AlarmEpisodeStream(spark, str(tmp_path))
    steps = [
        ({-10: 99.0, -5: 90.0, 5: 90.0, 10: 85.0}, [(2, 90.0), (2, 99.0)]),
        ({0: 81.0}, [(5, 99.0)]),
        ({-4: 70.0}, [(3, 90.0)]),
        ({6: 0.0}, []),
    ]
    for batch_number, (samples, expected) in enumerate(steps):
        assert (
            rows(
                feed(stream, batch_number, points("mem_used_percent", samples)),
                "periods",
                "worst_average",
            )
            == expected
        )


@pytest.mark.parametrize(("periods", "partition_hours"), [(2, 4), (7, 24)])
def test_episodes_spanning_partitions_match_full_recomputation(
    spark, tmp_path, periods, partition_hours
):
    alarm = replace(HIGH_MEMORY_ALARM, period_seconds=6 * 3_600, periods=periods)
    rng = Random(periods)
    stream = AlarmEpisodeStream(spark, str(tmp_path), alarm, partition_hours * 3_600)
    period_values = defaultdict(list)
    batches = [
        (range(17), 81),
        (range(17, 28), 81),
        ([6, 22], -99),
        ([22], 400),
        (range(28, 30), 81),
    ]
    for batch_number, (period_ids, min_value) in enumerate(batches):
        new_values = {
            period_id: float(min_value + rng.randrange(20)) for period_id in period_ids
        }
        for period_id, value in new_values.items():
            period_values[period_id].append(value)
        means = (
            sum(period_values[period_id]) / len(period_values[period_id])
            for period_id in sorted(period_values)
        )
        streaks = [
            list(streak)
            for breaching, streak in groupby(means, lambda mean: mean > 80)
            if breaching
        ]
        expected = sorted(
            (len(streak), max(streak)) for streak in streaks if len(streak) >= periods
        )

        samples = points(
            "mem_used_percent",
            {period_id * 360: value for period_id, value in new_values.items()},
        )
        assert (
            rows(feed(stream, batch_number, samples), "periods", "worst_average")
            == expected
        )


def test_stream_rejects_resume_with_different_settings(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        rows(run_stream(spark, "memory-alarm", f"{tmp_path}/in", f"{tmp_path}/out"))
        == []
    )
    with pytest.raises(JobError, match="new folder"):
        run_stream(spark, "capacity-alarm", f"{tmp_path}/in", f"{tmp_path}/out")
    with pytest.raises(JobError, match="new folder"):
        run_stream(
            spark,
            "memory-alarm",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            partition_seconds=3_600,
        )
    with pytest.raises(JobError, match="fixed length"):
        run_stream(
            spark,
            "gcp-vcpus",
            f"{tmp_path}/in",
            f"{tmp_path}/other",
            partition_seconds=3_600,
        )


def test_small_billing_batch_appends_only_new_machines(spark, tmp_path):
    stream = STREAMS["gcp-vcpus"](spark, str(tmp_path))
    feed(
        stream,
        0,
        [gcp_charge(name, "n2d-standard-4", 10.0) for name in (None, *"abcdefghi")],
    )
    initial_files = set(stream.machines.read().inputFiles())
    for _ in range(2):
        result = feed(
            stream,
            1,
            [gcp_charge(name, "n2d-standard-4", 1.0) for name in (None, "a", "new")],
        )
    assert rows(result, "vcpu_hours", "vcpus") == [(103.0, 44)]
    assert (
        initial_files < set(stream.machines.read().inputFiles())
        and stream.machines.read().count() == 11
    )
