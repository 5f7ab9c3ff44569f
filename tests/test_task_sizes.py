"""Test that rows per task stay bounded as metric volume grows. All samples are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from fleetmeter.jobs.history import MetricHistory
from fleetmeter.plans.alarms import (
    HIGH_MEMORY_ALARM,
    TERMINATING_CAPACITY_ALARM,
    flag_alarms,
)
from fleetmeter.plans.retention import RetentionPolicy
from fleetmeter.sinks.metric_store import MetricStore, to_metric_points
from fleetmeter.streaming.telemetry import MetricPublishStream
from fleetmeter.workspace import working_table
from tests.support import rows, utc, write_parquet

TASK_ROWS = 250
# Allow headroom because hashing and sampling do not balance partitions exactly.
MAX_TASK_ROWS = 1.5 * TASK_ROWS


@pytest.fixture(autouse=True)
def small_tasks(setting):
    setting("spark.fleetmeter.taskRows", str(TASK_ROWS))


def memory_datapoints(spark, num_instances: int, value: float = 90) -> DataFrame:
    """Return memory datapoints for ten consecutive five-minute periods per instance."""
    return spark.range(10 * num_instances, numPartitions=1).selectExpr(
        "'CWAgent' AS namespace",
        "'mem_used_percent' AS metric_name",
        "array(('InstanceId' AS name, 'i-' || (id DIV 10) AS value)) AS dimensions",
        "timestamp'2026-02-10T11:00:00Z' + id % 10 * INTERVAL 5 MINUTES AS ts",
        "'Average' AS statistic",
        f"double({value}) AS metric_value",
        "timestamp'2026-02-10T12:00:00Z' AS received_at",
    )


def max_rows_per_file(directory: Path) -> int:
    return max(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def max_rows_per_task(df: DataFrame) -> int:
    return max(count for _, count in rows(df.groupBy(spark_partition_id()).count()))


def test_merging_small_batch_into_large_store_limits_task_size(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path))
    store.merge(memory_datapoints(spark, 400), download=1)
    store.merge(memory_datapoints(spark, 3, value=5), download=2)
    assert rows(store.table.read().groupBy("download", "metric_value").count()) == [
        (1, 90.0, 3_970),
        (2, 5.0, 30),
    ]
    assert max_rows_per_file(tmp_path) <= MAX_TASK_ROWS


def test_flagging_alarms_limits_task_size(spark):
    flagged_df = flag_alarms(
        to_metric_points(memory_datapoints(spark, 400)),
        [HIGH_MEMORY_ALARM, TERMINATING_CAPACITY_ALARM, HIGH_MEMORY_ALARM],
    )
    assert rows(flagged_df.groupBy("in_alarm").count()) == [(False, 400), (True, 3_600)]
    assert max_rows_per_task(flagged_df) <= MAX_TASK_ROWS


def test_history_ingestion_and_rollup_limit_task_size(spark, tmp_path):
    history = MetricHistory(spark, str(tmp_path), RetentionPolicy.parse())
    for batch_number, num_instances in enumerate((400, 3)):
        samples = working_table(
            to_metric_points(memory_datapoints(spark, num_instances)), "samples"
        )
        history.add(samples, utc("2026-02-10T12:00"), batch_number)
    assert rows(history.read().groupBy("period_seconds", "samples").count()) == [
        (1, 1, 3_970),
        (1, 2, 30),
    ]
    history.age(utc("2026-06-01T12:00"))
    assert rows(history.read().groupBy("period_seconds", "samples").count()) == [
        (3_600, 10, 397),
        (3_600, 20, 3),
    ]
    assert max_rows_per_file(tmp_path) <= MAX_TASK_ROWS


def test_publishing_single_probe_and_day_limits_task_size(spark, tmp_path):
    noon = utc("2026-02-10T12:00")
    lines = [
        ("i-1", noon - timedelta(seconds=age), "1 2 3 4 5 6", 7, 8, noon)
        for age in range(600)
    ]
    source = write_parquet(tmp_path / "lines" / "day.parquet", "telemetry_lines", lines)
    published = MetricPublishStream(spark, str(tmp_path / "stream")).catch_up(source)
    assert rows(published.groupBy("metric_value").count()) == [
        (float(value), 600) for value in range(1, 8)
    ]
    assert {path.parent.name for path in tmp_path.rglob("part-*.parquet")} == {
        "day=2026-02-10"
    }
    assert max_rows_per_file(tmp_path / "stream") <= MAX_TASK_ROWS


def test_pivoting_statistics_limits_task_size(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path))
    maxima = memory_datapoints(spark, 200, value=99)
    store.merge(
        memory_datapoints(spark, 200).union(
            maxima.withColumn("statistic", lit("Maximum"))
        ),
        download=1,
    )
    pivoted_df = store.datapoints()
    assert rows(pivoted_df.groupBy("download", "average", "maximum").count()) == [
        (1, 90.0, 99.0, 2_000)
    ]
    assert max_rows_per_task(pivoted_df) <= MAX_TASK_ROWS


def test_copying_rows_outside_batch_time_range_limits_task_size(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path))
    is_last_period = col("ts") == utc("2026-02-10T11:45")
    store.table.insert(
        memory_datapoints(spark, 400)
        .filter(~is_last_period)
        .withColumn("download", lit(1))
    )
    store.merge(memory_datapoints(spark, 3).filter(is_last_period), download=2)
    assert rows(store.table.read().groupBy("download").count()) == [(1, 3_600), (2, 3)]
    assert all(
        max_rows_per_file(tmp_path / folder) <= MAX_TASK_ROWS
        for folder in store.table.version.folders.values()
    )
