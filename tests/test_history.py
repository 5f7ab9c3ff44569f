"""Tests that incremental downsampling of metric history matches a full recompute from the raw samples."""

from datetime import timedelta
from random import Random

import pytest

from fleetmeter.errors import JobError, MissingSourceError
from fleetmeter.jobs.history import MetricHistory, compact_metric_history
from fleetmeter.plans.retention import RetentionPolicy, to_history_rows, with_averages
from tests.records import sample
from tests.support import assert_same_rows, frame, rows, utc

NOON = utc("2026-02-10T12:00")


def loads(spark, *age_value_pairs: tuple[timedelta, float | None]):
    records = [
        sample("i-1", "CPUUtilization", (NOON - age).isoformat(), value)
        for age, value in age_value_pairs
    ]
    return frame(spark, "metric_points", records)


def test_retention_tier_age_limits_are_inclusive(spark):
    limits = (timedelta(hours=3), timedelta(15), timedelta(63), timedelta(455))
    epsilon = timedelta(microseconds=1)
    ages = [
        -timedelta(1),
        *(limit + offset for limit in limits for offset in (0 * epsilon, epsilon)),
    ]
    points_df = loads(
        spark, *((age, float(i)) for i, age in enumerate(ages)), (epsilon, None)
    )
    periods = rows(
        RetentionPolicy.parse().aged(to_history_rows(points_df), NOON),
        "maximum",
        "period_seconds",
    )
    assert [period for _, period in periods] == [1, 1, 60, 60, 300, 300, 3_600, 3_600]


def test_incremental_downsampling_at_unaligned_times_matches_full_recompute(
    spark, tmp_path
):
    rng = Random(0)
    retention = RetentionPolicy.parse(["1m:1h", "10m:1d", "2h:3d"])
    batches = [
        loads(
            spark, *((timedelta(rng.uniform(0, 3)), rng.random()) for _ in range(900))
        )
        for _ in range(2)
    ]
    history = MetricHistory(spark, str(tmp_path), retention)
    for batch_id in (1, 0, 1):
        history.add(batches[batch_id], NOON, batch_id)
    for elapsed in (
        timedelta(seconds=2_345),
        timedelta(seconds=2_345),
        timedelta(1.77),
    ):
        history.age(NOON + elapsed)
        expected_df = retention.aged(
            to_history_rows(batches[0].union(batches[1])), NOON + elapsed
        )
        assert_same_rows(history.read(), with_averages(expected_df))
    history.age(NOON)
    assert_same_rows(history.read(), with_averages(expected_df))
    history.age(NOON + timedelta(4))
    assert rows(history.read()) == [] and not history.table.partitions()


def test_compaction_rewrites_only_partitions_crossing_a_tier_boundary(spark, tmp_path):
    history = MetricHistory(spark, str(tmp_path), RetentionPolicy.parse())
    history.add(
        loads(spark, *((timedelta(days), 1.0) for days in (2, 14.9, 30, 100))),
        NOON,
        delivery=1,
    )
    partitions_before = set(history.table.version.folders.values())
    compacted_df = compact_metric_history(spark, str(tmp_path), NOON + timedelta(1))
    assert rows(compacted_df, "period_seconds") == [(60,), (300,), (300,), (3_600,)]
    assert len(partitions_before & set(history.table.version.folders.values())) == 3
    with pytest.raises(MissingSourceError):
        compact_metric_history(spark, f"{tmp_path}/absent", NOON)


@pytest.mark.parametrize(
    "tiers", [[], ["60"], ["0s:1h"], ["2m:1h", "5m:1d"], ["7h:1d"], ["1m:2d", "5m:1d"]]
)
def test_rejects_invalid_retention_tiers(tiers):
    with pytest.raises(JobError):
        RetentionPolicy.parse(tiers)
