"""End-to-end tests for the monitoring, inventory, node and benchmark jobs, using synthetic input files."""

import json
from datetime import datetime, timedelta

import pytest

from fleetmeter.errors import JobError
from fleetmeter.jobs import benchmarks, capacity, inventory, nodes, utilization
from fleetmeter.plans.placement import SHARED_POOL_PATH
from tests.support import pairs, read_csv_folder, rows, utc, write_files, write_parquet

NOON = utc("2026-02-10T12:00")


def sample(instance_id: str, metric: str, minutes_ago: int, value: float) -> tuple:
    namespace = "CWAgent" if metric.startswith("mem_") else "AWS/EC2"
    return (
        instance_id,
        "InstanceId",
        namespace,
        metric,
        NOON - timedelta(minutes=minutes_ago),
        value,
        NOON,
    )


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def stored(spark, out):
    return lambda name, *columns: rows(spark.read.parquet(str(out / name)), *columns)


@pytest.fixture
def instances(tmp_path) -> str:
    tags = {
        "i-1": pairs(("AutoStop", "true")),
        "i-2": pairs(("Name", "web")),
        "i-3": pairs(("AutoStop", None)),
    }
    records = [
        (
            instance_id,
            "account",
            "m7a.large",
            "us-east-1a",
            "running",
            None,
            NOON,
            None,
            tags[instance_id],
        )
        for instance_id in tags
    ]
    return write_parquet(tmp_path / "instances.parquet", "ec2_instances", records)


def test_instance_peaks_are_exported_with_fixed_precision(
    spark, tmp_path, instances, out, stored
):
    samples = [
        sample("i-1", "CPUUtilization", 5, 5.125),
        sample("i-1", "NetworkIn", 5, 6_000_000.0),
        sample("i-1", "NetworkOut", 2_000, 1_500_000.0),
        sample("i-1", "mem_used", 5, 2.0**30),
        sample("i-1", "mem_cached", 9, 2.0**29),
        sample("i-1", "EBSReadOps", 5, 750.0),
        sample("i-2", "mem_cached", 5, 2.0**30),
        sample("i-2", "CPUUtilization", 3_000, 99.0),
    ]
    metrics_path = write_parquet(tmp_path / "metrics.parquet", "metric_points", samples)
    utilization.export_instance_peaks(
        spark,
        instances,
        metrics_path,
        str(out),
        NOON,
        lookback_days=2,
        period_seconds=300,
    )
    header, *records = (
        ",".join(record) for record in read_csv_folder(out / "instance_peaks")
    )
    assert header == (
        "uuid,cloud_csp,instance type,region,max cpu%,max mem used,max network bw,max disk bw used,max iops"
    )
    assert sorted(records)[:2] == [
        "i-1,AWS,m7a.large,us-east-1,5.12,1.50,0.20000000,0.00,2",
        "i-2,AWS,m7a.large,us-east-1,0.00,0.00,0.00000000,0.00,0",
    ]
    assert stored("without_memory_metrics") == [("i-2",), ("i-3",)]


def test_idle_scan_uses_custom_window_and_threshold(
    spark, tmp_path, instances, out, stored
):
    offsets = {"i-1": (11, 70), "i-2": (40, 41), "i-3": (11, 40)}
    samples = [
        sample(instance_id, "CPUUtilization", minutes_ago, 4.0)
        for instance_id in offsets
        for minutes_ago in offsets[instance_id]
    ]
    metrics_path = write_parquet(
        tmp_path / "m.parquet",
        "metric_points",
        [*samples, sample("i-1", "CPUUtilization", 10, 90.0)],
    )
    run_time = datetime(2026, 2, 10, 11, 50)
    utilization.scan_idle_instances(
        spark,
        instances,
        metrics_path,
        str(out),
        run_time,
        window_minutes=60,
        cpu_threshold=4.0,
    )
    assert stored("idle_notices", "instance_id", "name", "action") == [
        ("i-1", None, "stop"),
        ("i-2", "web", "notify"),
    ]
    assert stored("stop_list") == [("i-1", "us-east-1")]
    with pytest.raises(JobError, match="multiple of 30"):
        utilization.scan_idle_instances(
            spark, instances, metrics_path, str(out), NOON, window_minutes=45
        )


def test_check_tags_writes_notices(spark, instances, out, stored):
    inventory.check_tags(spark, instances, str(out))
    assert stored("tag_notices", "instance_id", "finding") == [
        ("i-2", "missing_autostop"),
        ("i-2", "untagged"),
    ]


def test_add_autostop_tags_is_idempotent(spark, instances, out, stored):
    batch_counts = []
    for _ in range(2):
        assert rows(inventory.add_autostop_tags(spark, instances, str(out))) == [
            ("i-1", "AutoStop", "true", False),
            ("i-2", "AutoStop", "true", True),
            ("i-2", "Name", "web", False),
            ("i-3", "AutoStop", None, False),
        ]
        assert stored("tag_warnings", "instance_id") == [("i-2",)]
        batch_counts.append(inventory.open_tag_table(spark, str(out)).batch_count())
    assert batch_counts[0] == batch_counts[1]


def test_check_images_writes_each_image_to_exactly_one_output(spark, tmp_path, out):
    dry_runs = [
        {"instance_type": name, "exit_code": 254, "reply": "(DryRunOperation)"}
        for name in ("m7a.large", "c6a.large")
    ]
    probes = [
        (
            "ami-1",
            "east",
            1,
            "available",
            "x86_64",
            "Linux",
            None,
            'The "best", really',
            dry_runs,
        ),
        ("ami-2", "east", 1, "available", "arm64", "Linux", "seller", "arm", dry_runs),
        ("ami-2", "west", 2, "available", "x86_64", "Linux", "seller", "x86", dry_runs),
        ("ami-3", "east", 1, None),
    ]
    inventory.check_images(
        spark,
        write_parquet(tmp_path / "probes.parquet", "image_probes", probes),
        str(out),
    )
    assert read_csv_folder(out / "compatible_images") == [
        [
            "AMI_ID",
            "Region",
            "Architecture",
            "Platform",
            "Owner",
            "Name",
            "Compatible_Instance_Types",
        ],
        [
            "ami-1",
            "east",
            "x86_64",
            "Linux",
            "",
            'The "best", really',
            "m7a.large;c6a.large",
        ],
    ]
    assert read_csv_folder(out / "incompatible_images") == [
        ["AMI_ID", "Region", "Platform", "Owner", "Name", "Error_Message"],
        [
            "ami-2",
            "east",
            "Linux",
            "seller",
            "arm",
            "Architecture arm64 not AMD compatible",
        ],
        [
            "ami-3",
            "none",
            "unknown",
            "unknown",
            "unknown",
            "AMI not found in any region",
        ],
    ]


def test_inventory_jobs_read_saved_api_responses(spark, tmp_path, out):
    item = {
        "resourceType": "AWS::EC2::Instance",
        "configuration": {"instanceType": "m7a.large", "state": {"name": "running"}},
    }
    page = {
        "Reservations": [
            {"Instances": []},
            {"Instances": [{"InstanceId": "i-1"}, {"InstanceId": "i-2"}]},
        ]
    }
    folder = write_files(
        tmp_path,
        {
            "items.json": json.dumps({"Results": [json.dumps(item)] * 2}),
            "page.json": json.dumps(page),
        },
    )
    inventory.count_running_instances(spark, f"{folder}/items.json", str(out))
    assert read_csv_folder(out / "running_instances")[1:] == [["m7a.large", "", "2"]]
    flattened_df = inventory.flatten_instance_listing(
        spark, f"{folder}/page.json", str(out)
    )
    assert rows(flattened_df, "reservation_pos", "instance_pos", "instance_id") == [
        (2, 1, "i-1"),
        (2, 2, "i-2"),
    ]


def test_capacity_reports_list_failed_launches_and_reservations(spark, tmp_path, out):
    message = (
        '{"errorCode":"InsufficientInstanceCapacity",\n"instanceType":"m7a.large"}'
    )
    logs = write_parquet(
        tmp_path / "logs.parquet",
        "api_logs",
        [(1, NOON, "east", "RunInstances", message, NOON)] * 2,
    )
    capacity.report_launch_failures(spark, logs, str(out))
    assert (
        read_csv_folder(out / "launch_failures")[1:]
        == [["1", "2026-02-10T12:00:00.000000Z", message]] * 2
    )

    reservations = [
        {"State": "failed", "InstanceType": f"{family}.large", "TotalInstanceCount": 3}
        for family in ("m7a", "c8a")
    ]
    write_files(
        tmp_path, {"reply.json": json.dumps({"CapacityReservations": reservations})}
    )
    capacity.report_failed_reservations(
        spark, f"{tmp_path}/reply.json", str(out), families=["c8a"]
    )
    _, (_, *reservation) = read_csv_folder(out / "failed_reservations")
    assert reservation == ["c8a.large", "", "3", "", ""]


def test_pod_placement_reports_uninspected_workers(spark, tmp_path, out, stored):
    pods = [
        {"pod_name": f"sysbench-{digit}", "container_id": f"containerd://{digit * 64}"}
        for digit in "12"
    ]
    cgroups = f"{SHARED_POOL_PATH}:0-3, 8\n/cri-containerd-{'1' * 64}:4-7\n/cri-containerd-{'2' * 64}:"
    dumps = [
        {"node_name": "seen", "pods": pods, "cgroup_text": cgroups},
        {"node_name": "unseen", "pods": pods},
        {
            "node_name": "control",
            "labels": pairs(("node-role.kubernetes.io/master", "")),
        },
    ]
    placement_df = nodes.report_pod_placement(
        spark, write_parquet(tmp_path / "nodes.parquet", "node_dumps", dumps), str(out)
    )
    assert rows(placement_df, "pod_name", "pinned", "cores") == [
        ("sysbench-1", True, "4-7"),
        ("sysbench-2", False, "0-3,8"),
    ]
    assert stored("uninspected_nodes") == [("unseen",)]


def test_label_sync_upserts_and_deletes_idempotently(spark, tmp_path, out, stored):
    def label_key(group_id: int) -> str:
        return f"custom.io/ccd-group-{group_id}"

    labels = pairs(
        (label_key(0), "false"),
        (label_key(7), "true"),
        (label_key(51), "x"),
        ("pool", None),
    )
    dumps = [
        {"node_name": "a", "labels": labels, "cpu_l3": [{"l3_id": 4}, {"l3_id": 9}]},
        {"node_name": "b"},
    ]
    source = write_parquet(tmp_path / "nodes.parquet", "node_dumps", dumps)
    columns = ("node_name", "added", "removed", "labels_after")
    assert rows(nodes.sync_cache_labels(spark, source, str(out)), *columns) == [
        ("a", 1, 1, 4),
        ("b", 6, 0, 6),
    ]
    table = nodes.open_label_table(spark, str(out))
    expected = [
        (label_key(0), "true"),
        (label_key(1), "true"),
        (label_key(51), "x"),
        ("pool", None),
    ]
    assert rows(table.read().filter("node_name = 'a'"), "key", "value") == expected
    assert stored("fallback_nodes") == [("b", 0)]

    version = table.version
    assert rows(nodes.sync_cache_labels(spark, source, str(out)), *columns) == [
        ("a", 0, 0, 4),
        ("b", 0, 0, 6),
    ]
    assert table.version == version


def test_benchmark_reports_read_from_directory(spark, tmp_path, out, stored):
    passes = "".join(
        f"Avr: 1 2 3 4 | 5 6 7 {rating + 100}\nTot: 1 2 {rating}\n"
        for rating in (10, 15)
    )
    files = {
        "1/perf.txt": " 3,000 cycles\n 2,000 instructions\n <not supported> LLC-loads\n",
        "1/7zip.txt": f"Instance Type : m7a.large\n{passes}",
        "1/before.lst": "old\n",
        "1/after.lst": "old\nnew\n",
        "2/before.lst": "old\n",
        "2/after.lst": "old\n",
    }
    source = write_files(tmp_path / "runs", files)
    analysis_df = benchmarks.analyse_perf_reports(spark, source, str(out))
    assert rows(analysis_df, "object_key", "ipc", "llc_miss_pct") == [
        ("runs/1/perf.txt", 0.666, None)
    ]

    benchmarks.summarise_compression_logs(spark, source, str(out))
    assert stored(
        "compression_passes", "run_no", "compress_mips", "decompress_mips"
    ) == [(1, 10, 110), (2, 15, 115)]
    assert stored("compression_summaries") == [
        ("runs/1/7zip.txt", "m7a.large", 2, 15, 12, 115, 112)
    ]

    assert rows(benchmarks.find_new_profiles(spark, source, str(out))) == [
        ("runs/1", "new", 1)
    ]
    assert stored("unproductive_runs") == [("runs/2",)]


def test_only_newer_run_replaces_stored_run(spark, tmp_path, out):
    for folder, day, expected_folder in (
        ("first", 10, "first"),
        ("older", 9, "first"),
        ("newer", 11, "newer"),
        ("newer", 11, "newer"),
    ):
        info = f"INSTANCE: m7a-large\nBenchmarks ended at: 01-{day:02d}-2026_10-00"
        latest_runs_df = benchmarks.update_latest_runs(
            spark, write_files(tmp_path / folder, {"INFO": info}), str(out)
        )
        assert rows(latest_runs_df, "instance", "object_key") == [
            ("m7a-large", f"{expected_folder}/INFO")
        ]


def test_bucket_index_filters_by_prefix(spark, tmp_path, out, stored):
    write_files(tmp_path, {"keys.txt": "lab/b.PDF\nlab/A\nlab/z/\nother/c.txt\n"})
    benchmarks.index_bucket(
        spark,
        f"{tmp_path}/keys.txt",
        str(out),
        "https://files.example.test",
        prefix="lab/",
    )
    assert stored("bucket_index", "parent", "position", "name", "url", "icon") == [
        ("", 1, "lab", None, None),
        ("lab", 1, "z", None, None),
        ("lab", 2, "A", "https://files.example.test/lab/A", "fa-file"),
        ("lab", 3, "b.PDF", "https://files.example.test/lab/b.PDF", "fa-file-pdf"),
    ]
