"""Tests for landing raw files as the tables used by the built-in queries. All test data is synthetic."""

import json

import pytest

from fleetmeter.errors import JobError, MissingSourceError
from fleetmeter.jobs import landing, utilization
from fleetmeter.plans.alarms import (
    HIGH_MEMORY_ALARM,
    TERMINATING_CAPACITY_ALARM,
    flag_alarms,
)
from fleetmeter.plans.images import get_lookup_outcomes
from fleetmeter.plans.placement import CONTROL_PLANE_LABELS, summarize_inspections
from fleetmeter.plans.telemetry import count_lines_by_status
from fleetmeter.queries import (
    azure,
    benchmarks,
    capacity,
    inventory,
    monitoring,
    nodes,
    portfolio,
    telemetry,
)
from tests.records import azure_vm
from tests.support import rows, utc, write_files


@pytest.fixture
def data(tmp_path) -> str:
    return str(tmp_path / "data")


@pytest.fixture
def notices(spark, data):
    return lambda name, column: [
        value for (value,) in rows(spark.read.parquet(f"{data}/notices/{name}"), column)
    ]


def test_lands_csv_files_and_azure_sizes(spark, tmp_path, data):
    usage_csv = (
        'Date,Quantity,AdditionalInfo\n202601,2,"{""ServiceType"":""Standard_D4""}"'
    )
    source = write_files(
        tmp_path / "my exports",
        {"azure/a+b 100%.csv": usage_csv, "vcpu/other.csv": "cloud"},
    )
    landing.land_csv_files(spark, f"{source}/", data)
    landing.land_azure_sizes(
        spark,
        data,
        size_map=write_files(tmp_path, {"map.csv": "Standard_D4,4"}) + "/map.csv",
    )
    expected = [("azure/a+b 100%.csv", 2, "used", 2026, 1, 2.0, "Standard_D4", 4)]
    assert rows(azure.azure_usage_resolve(spark, data)) == expected


def test_lands_documents(spark, tmp_path, data):
    event = {
        "eventTypeCode": "AWS_EC2_INSUFFICIENT_CAPACITY",
        "statusCode": "open",
        "region": "east",
    }
    responses = {
        "health_event/1.json": json.dumps({"events": [event, event]}),
        "gcp_asset/1.json": "[{}, {}]",
    }
    landed_df = landing.land_documents(
        spark, write_files(tmp_path / "replies", responses), data
    )
    assert len(set(rows(landed_df, "doc_id"))) == 4
    assert rows(capacity.capacity_health_events(spark, data), "region") == [
        ("east",),
        ("east",),
    ]


def test_lands_instances_and_metrics(spark, tmp_path, data):
    listing = {
        "Reservations": [
            {"Instances": [{"InstanceId": "i-1", "InstanceType": "m7a.large"}]}
        ]
    }
    statistics = {
        "Label": "CPUUtilization",
        "Datapoints": [{"Timestamp": "2026-02-10T11:00:00Z", "Average": 7.0}],
    }
    write_files(
        tmp_path,
        {"listing.json": json.dumps(listing), "i-1/cpu.json": json.dumps(statistics)},
    )
    landing.land_instances(spark, f"{tmp_path}/listing.json", data)
    landing.land_metrics(spark, f"{tmp_path}/i-*/*.json", data, "Average")
    assert rows(monitoring.cpu_percentiles_approx(spark, data)) == [
        ("m7a.large", 1, 7.0, 7.0, 7.0, 7.0)
    ]


def test_lands_jsonl_documents_from_directory(spark, tmp_path, data, notices):
    lines = [json.dumps(azure_vm("A", "west"))] * 5 + ['{"type": "cut']
    landing.land_documents(
        spark,
        write_files(tmp_path / "in", {"azure_resource/all.jsonl": "\n".join(lines)}),
        data,
    )
    assert rows(portfolio.azure_resource_portfolio(spark, data), "quantity") == [(5,)]
    assert notices("resource_docs", "opening") == ['{"type": "cut']


@pytest.fixture
def metric_replies(tmp_path) -> str:
    def make_response(
        label: str, minutes: list[int], request_params=None, **statistics
    ) -> str:
        points = [
            {"Timestamp": f"2026-02-10T11:{minute:02d}:00Z", **statistics}
            for minute in minutes
        ]
        return json.dumps(
            {"Label": label, "Datapoints": points} | (request_params or {})
        )

    queue_params = {
        "Namespace": "Own",
        "Dimensions": [{"Name": "Queue", "Value": "orders"}],
    }
    files = {
        "i-1/memory.json": make_response(
            "mem_used_percent", [0, 5], Average=40, Maximum=95
        ),
        "web pool/losses.json": make_response(
            "GroupTerminatingCapacity", [0, 1, 3], Maximum=1.0
        ),
        "other/depth.json": make_response("Depth", [0], queue_params, Average=2.5),
        "other/cut.json": '{"Label": "Dep',
    }
    return write_files(tmp_path / "replies", files)


def test_each_alarm_uses_its_configured_statistic(spark, metric_replies, data, notices):
    landed_df = landing.land_metric_replies(spark, metric_replies, data)
    flagged_df = flag_alarms(landed_df, [HIGH_MEMORY_ALARM, TERMINATING_CAPACITY_ALARM])
    assert rows(flagged_df.filter("in_alarm"), "dimension_value", "period_start") == [
        ("web pool", utc("2026-02-10T11:01"))
    ]
    assert rows(
        flagged_df.filter("statistic = 'Average'"),
        "namespace",
        "dimension_name",
        "metric_value",
    ) == [
        *[("CWAgent", "InstanceId", 40.0)] * 2,
        ("Own", "Queue", 2.5),
    ]
    assert notices("metric_datapoints", "opening") == ['{"Label": "Dep']

    def evaluate_memory_alarm(source: str, statistic: str) -> list[tuple]:
        rule = ("CWAgent", "mem_used_percent", statistic, 80, 300)
        return rows(
            utilization.evaluate_alarm(spark, source, f"{data}/out", *rule),
            "dimension_value",
        )

    table = f"{data}/{landing.METRIC_STORE}"
    assert (
        evaluate_memory_alarm(table, "Average"),
        evaluate_memory_alarm(table, "Maximum"),
    ) == ([], [("i-1",)])
    assert evaluate_memory_alarm(f"{metric_replies}/i-1/*.json", "Average") == []
    with pytest.raises(JobError, match="cut.json"):
        evaluate_memory_alarm(f"{metric_replies}/*/*.json", "Average")


def test_lands_single_statistic_as_samples(spark, metric_replies, data):
    landing.land_metrics(spark, metric_replies, data, "Average")
    assert (
        rows(monitoring.memory_alarm(spark, data))
        == rows(monitoring.scaling_group_alarm(spark, data))
        == []
    )
    landing.land_metrics(spark, metric_replies, data, "Maximum")
    assert rows(monitoring.scaling_group_alarm(spark, data)) == [
        ("web pool", utc("2026-02-10T11:01"), 1.0, 1.0)
    ]
    landed_df = landing.land_metrics(
        spark, f"{metric_replies}/i-1", data, "Maximum", "Agent", "Host"
    )
    assert rows(
        landed_df, "namespace", "dimension_name", "dimension_value", "metric_value"
    ) == [
        *[("AWS/AutoScaling", "AutoScalingGroupName", "web pool", 1.0)] * 3,
        *[("Agent", "Host", "i-1", 95.0)] * 2,
        *[("CWAgent", "InstanceId", "i-1", 95.0)] * 2,
        ("Own", "Queue", "orders", 2.5),
    ]


def test_deduplicates_audit_and_log_events_across_overlapping_downloads(
    spark, tmp_path, data, notices
):
    error = "InsufficientInstanceCapacity for m7a.large,\nbitte später"
    launch_event = {
        "EventId": "a/1",
        "EventName": "RunInstances",
        "EventTime": "2026-02-10T12:40:00+01:00",
    }
    log_event = {"eventId": "9" * 50, "timestamp": 1_770_721_200_123, "message": error}
    first_batch = {
        "1.json": json.dumps(
            {"Events": [launch_event | {"CloudTrailEvent": error}] * 2}
        )
    }
    second_batch = first_batch | {
        "2.json": json.dumps({"events": [log_event, {"message": "no id"}]}),
        "3.json": "<html>",
    }
    landing.land_audit_logs(
        spark, write_files(tmp_path / "first", first_batch), data, "east"
    )
    for _ in range(2):
        landed_df = landing.land_audit_logs(
            spark, write_files(tmp_path / "second/region=west", second_batch), data
        )

    assert rows(
        landed_df,
        "source_id",
        "source",
        "region",
        "event_time",
        "event_name",
        "message",
    ) == [
        ("9" * 50, "log", "west", utc("2026-02-10T11:00:00.123"), None, error),
        ("a/1", "audit", "east", utc("2026-02-10T11:40"), "RunInstances", error),
    ]
    assert len(list(tmp_path.glob("data/api_logs.parquet/batch=*"))) == 2
    assert [path[-6:] for path in notices("api_logs", "saved_as")] == [
        "2.json",
        "3.json",
    ]
    assert rows(capacity.capacity_launch_failures(spark, data), "message") == [(error,)]
    assert rows(
        capacity.capacity_error_stream(spark, data), "region", "error_count"
    ) == [("east", 1), ("west", 1)]


def test_lands_probe_text_incrementally(spark, tmp_path, data, notices):
    def make_probe_text(*lines: str) -> str:
        return "".join(
            f"i-1\t2026-02-10T11:00:0{second}Z\t4\t8\t{line}\n"
            for second, line in enumerate(lines)
        )

    source = write_files(
        tmp_path / "probe",
        {
            "1.txt": make_probe_text("Avg_MHz\tBusy%", "1\t10\t3000 0 0 9"),
            "2.txt": "noise",
        },
    )
    landing.land_probe_text(spark, source, data, batch_bytes=1)
    write_files(
        tmp_path / "probe",
        {"3.txt": make_probe_text("", "1 20 3500 0 0 9", "1 2", " 1 2 3 4 5 6")},
    )
    for _ in range(2):
        landed_df = landing.land_probe_text(spark, source, data)

    time_range = (utc("2026-02-10T11:00:00"), utc("2026-02-10T11:00:03"))
    assert rows(count_lines_by_status(landed_df)) == [
        ("i-1", 6, 2, 1, 3, *time_range, 15.0, 3250.0)
    ]
    assert notices("telemetry_lines", "value") == ["noise"]
    assert telemetry.telemetry_publish_stream(spark, data).count() == 14


def test_lands_node_inspections(spark, tmp_path, data, notices):
    labels = {
        "a": {"node.kubernetes.io/instance-type": "m7a.large", "x": None},
        "b": {},
        "c": {},
    }
    labels["control"] = {CONTROL_PLANE_LABELS[0]: ""}
    files = {
        "nodes.json": json.dumps(
            {
                "items": [
                    {"metadata": {"name": name, "labels": labels[name]}}
                    for name in labels
                ]
            }
        ),
        "cut.json": '{"items": [',
        "a/pods.txt": f"sysbench-1   containerd://{'a' * 64}\r\nsysbench-2 \r\n",
        "a/cpusets.txt": f"/cri-containerd-{'a' * 64}.scope/cpuset.cpus:0-1\n",
        "a/caches.txt": "CPU 0 -> L3 Cache 0\nCPU 1 -> L3 Cache 1\nCPU 1 -> L3 Cache 1\n",
        "more.jsonl": json.dumps({"path": "b/cpusets.txt", "content": ""}),
    }
    landed_df = landing.land_node_inspections(
        spark, write_files(tmp_path / "saved", files), data
    )
    assert rows(summarize_inspections(landed_df)) == [
        ("a", True, 2, 2, 2, 2, 1, 1, 1),
        ("b", True, 0, 0, 0, 0, 0, 0, 0),
        ("c", False, 0, 0, 0, 0, 0, 0, 0),
        ("control", False, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert rows(nodes.pod_cpu_placement(spark, data)) == [
        ("a", "a" * 12, "sysbench-1", True, "0-1")
    ]
    assert (
        notices("uninspected_nodes", "node_name"),
        notices("node_dumps", "opening"),
    ) == (["c"], ['{"items": ['])


def test_lands_image_lookups(spark, tmp_path, data, notices):
    files = {
        "ami-1/1-us-east-1/lookup.txt": "None\n",
        "ami-1/2-eu-west-1/lookup.txt": 'x86_64\tavailable\tNone\t\t"größe", 2 \n',
        "ami-1/2-eu-west-1/10-c7a.large.dry-run": "0",
        "ami-1/2-eu-west-1/2-m7a.large.dry-run": "254\n\nAn error occurred (DryRunOperation)",
        "ami-1/2-eu-west-1/3-r7a.large.dry-run": "254\ndryrunoperation",
        "ami-2/1-us-east-1/lookup.txt": "x86_64\tavail",
        "ami-2/1-us-east-1/1-m7a.large.dry-run": "1",
    }
    landed_df = landing.land_image_lookups(
        spark, write_files(tmp_path / "saved", files), data
    )
    assert rows(get_lookup_outcomes(landed_df)) == [
        ("ami-1", 1, "us-east-1", None, None, None, None, None, 0, None),
        (
            "ami-1",
            2,
            "eu-west-1",
            "x86_64",
            "available",
            None,
            "",
            '"größe", 2 ',
            3,
            "m7a.large;c7a.large",
        ),
    ]
    assert rows(
        inventory.image_compatibility_check(spark, data), "compatible_types"
    ) == [("m7a.large;c7a.large",)]
    assert notices("image_probes", "opening") == ["1", "x86_64\tavail"]


def test_lands_benchmark_results(spark, tmp_path, data):
    files = {
        "1/INFO": "JVM: OpenJDK21",
        "1/after.lst": "new",
        "m7a_bare_20250407_120000.zip": b"\x00\xff",
    }
    landed_df = landing.land_benchmark_results(
        spark, write_files(tmp_path / "runs", files), data
    )
    assert rows(landed_df, "content") == [(None,), ("JVM: OpenJDK21",), ("new",)]
    assert rows(benchmarks.run_info_table(spark, data), "object_key", "jvm") == [
        ("runs/1/INFO", "OpenJDK21")
    ]
    assert rows(benchmarks.archive_catalog(spark, data), "instance", "total_bytes") == [
        ("m7a", 2)
    ]


@pytest.mark.parametrize(
    "land",
    [
        landing.follow_probe_files,
        landing.land_audit_logs,
        landing.land_benchmark_results,
        landing.land_csv_files,
        landing.land_documents,
        landing.land_image_lookups,
        landing.land_metric_replies,
        landing.land_node_inspections,
        landing.land_probe_text,
    ],
)
def test_missing_source_raises_without_writing_output(spark, tmp_path, data, land):
    with pytest.raises(MissingSourceError):
        land(spark, str(tmp_path / "absent"), data)
    assert not (tmp_path / "data").exists()
