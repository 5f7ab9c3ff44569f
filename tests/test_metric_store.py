"""Tests for deduplicating datapoints across overlapping metric downloads. All test data is synthetic."""

import json
import os

import pytest

from fleetmeter.jobs.landing import METRIC_STORE, land_metric_replies
from fleetmeter.jobs.utilization import evaluate_alarm
from fleetmeter.sinks.metric_store import MetricStore
from fleetmeter.sources.aws_replies import (
    read_datapoints,
    read_events,
    read_metric_points,
)
from tests.support import rows, utc, write_files

INSTANCE = {"Name": "InstanceId", "Value": "i-1"}
IMAGE = {"Name": "ImageId", "Value": "ami-1"}


def reply(
    minutes: list[int], dimensions=None, label="mem_used_percent", day=10, **statistics
) -> str:
    points = [
        {"Timestamp": f"2026-02-{day:02d}T11:{minute:02d}:00Z", **statistics}
        for minute in minutes
    ]
    return json.dumps({"Label": label, "Datapoints": points, "Dimensions": dimensions})


@pytest.mark.parametrize("order", [(1, 2), (2, 1, 2)])
def test_latest_download_replaces_entire_row_regardless_of_load_order(
    spark, tmp_path, order
):
    files = {
        "1/memory.json": reply([0, 5], [IMAGE, INSTANCE], Average=85, Maximum=99),
        "2/memory.json": reply([5, 10], [INSTANCE, IMAGE], Average=81),
    }
    source = write_files(tmp_path / "saved", files)
    data = str(tmp_path / "data")
    for download_id in order:
        land_metric_replies(
            spark, f"{source}/{download_id}", data, download=download_id
        )
    series_key = ("CWAgent", "mem_used_percent", "ImageId=ami-1,InstanceId=i-1")
    assert rows(MetricStore(spark, f"{data}/{METRIC_STORE}").datapoints()) == [
        (*series_key, utc("2026-02-10T11:00"), "i-1", 1, 85.0, 99.0),
        (*series_key, utc("2026-02-10T11:05"), "i-1", 2, 81.0, None),
        (*series_key, utc("2026-02-10T11:10"), "i-1", 2, 81.0, None),
    ]
    alarms_df = evaluate_alarm(
        spark,
        f"{data}/{METRIC_STORE}",
        f"{data}/out",
        *series_key[:2],
        "Average",
        80,
        300,
    )
    assert rows(alarms_df, "dimension_value", "previous_average") == [
        ("i-1", 81.0),
        ("i-1", 85.0),
    ]


def test_upsert_preserves_other_namespaces_series_and_days(spark, tmp_path):
    files = {"i-1/a.json": reply([0], Average=1), "b/b.json": reply([0], Average=2)}
    files["c/c.json"] = reply([0], [], day=9, Sum=3)
    source = write_files(tmp_path / "saved", files)
    data = str(tmp_path / "data")
    store = MetricStore(spark, f"{data}/{METRIC_STORE}")
    land_metric_replies(spark, f"{source}/i-1", data)
    land_metric_replies(
        spark, f"{source}/b", data, dimensions=["InstanceId=i-1", "Disk"]
    )
    partitions_before = store.table.version.folders
    land_metric_replies(spark, f"{source}/c", data, ["Sum"], "Own")
    assert partitions_before.items() < store.table.version.folders.items()
    assert rows(
        store.datapoints(["Average", "Sum"]),
        "namespace",
        "dimensions",
        "instance_id",
        "average",
        "sum",
    ) == [
        ("CWAgent", "Disk=b,InstanceId=i-1", "i-1", 2.0, None),
        ("CWAgent", "InstanceId=i-1", "i-1", 1.0, None),
        ("Own", "", None, None, 3.0),
    ]


def test_keeps_latest_value_per_statistic_within_a_download(spark, tmp_path):
    files = {
        "i-1/old.json": reply([0, 5], Average=9, Maximum=9),
        "i-1/new.json": reply([5, 10], Average=1),
    }
    source = write_files(tmp_path / "saved", files)
    os.utime(f"{source}/i-1/old.json", (1e9, 1e9))
    landed_df = land_metric_replies(spark, source, str(tmp_path / "data"))
    expected = [*[("Average", 1.0)] * 2, ("Average", 9.0), *[("Maximum", 9.0)] * 2]
    assert rows(landed_df, "statistic", "metric_value") == expected
    assert rows(
        read_metric_points(spark, f"{source}/*/*.json", "Average"), "metric_value"
    ) == [(1.0,), (1.0,), (9.0,)]


def test_parses_responses_once_for_valid_and_malformed_rows(spark, tmp_path):
    source = write_files(
        tmp_path, {"i-1/a.json": reply([0], Average=1), "i-1/cut.json": '{"Label'}
    )
    datapoints = read_datapoints(spark, source, ["Average"], None, [])
    for df in (*datapoints, *read_events(spark, source)):
        assert all("parsed-replies" in path for path in df.inputFiles())
    assert rows(datapoints.rows, "metric_value") == [(1.0,)]
    assert rows(datapoints.unreadable, "opening") == [('{"Label',)]
