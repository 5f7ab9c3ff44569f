from pathlib import Path

import pytest

from fleetmeter import cli
from fleetmeter.queries.registry import all_queries
from tests.records import instance, sample
from tests.support import data_dir, read_csv_folder, rows, write_files, write_parquet


def test_job_runs_with_typed_options(spark, tmp_path):
    source = f"{data_dir('sf0.001')}/gcp_billing.parquet"
    options = [
        "--source",
        source,
        "--output",
        str(tmp_path),
        "--run-date",
        "2025-06-30",
        "--hours-per-month",
        "10",
    ]
    assert cli.main(["export-gcp-portfolio", *options]) == 0
    records = read_csv_folder(tmp_path / "gcp_portfolio")[1:]
    assert records and all(
        int(hours) == 10 * int(quantity) for *_, quantity, hours, _ in records
    )


def test_query_uses_custom_run_time(spark, tmp_path):
    options = [
        "--data-dir",
        data_dir("sf0.01"),
        "--output",
        str(tmp_path),
        "--run-time",
        "2025-06-30T12:00",
    ]
    assert cli.main(["query", "--name", "gcp_core_sku_trend", *options]) == 0
    assert rows(
        spark.read.parquet(str(tmp_path / "gcp_core_sku_trend")), "year", "month"
    )[-1] == (2025, 5)


def test_search_alarm_and_statistics_commands_accept_custom_options(spark, tmp_path):
    def run_and_collect(table: str, column: str, command: str) -> list:
        assert cli.main([*command.split(), "--output", str(tmp_path / "out")]) == 0
        return [
            value
            for (value,) in rows(spark.read.parquet(f"{tmp_path}/out/{table}"), column)
        ]

    instances = [
        instance("i-1", name="web-1"),
        instance("i-2", name="web-2", state="stopped"),
        instance("i-3", "c7g.large"),
    ]
    instances_path = write_parquet(
        tmp_path / "instances.parquet", "ec2_instances", instances
    )
    cpu_samples = [
        sample("i-1", "CPUUtilization", f"2026-02-10T11:0{minute}", 50.0 + minute)
        for minute in range(4)
    ]
    metrics_path = write_parquet(
        tmp_path / "metrics.parquet", "metric_points", cpu_samples
    )
    listing_path = write_files(
        tmp_path / "listing", {"keys.txt": "a/Heap.log\nb/flame.svg"}
    )

    search_cmd = f"search-instances --instances {instances_path} --type-pattern m7* --states stopped pending"
    assert run_and_collect("found_instances", "instance_id", search_cmd) == ["i-2"]
    hosts_cmd = f"plan-benchmark-hosts --instances {instances_path} --instance-types m7a.xlarge c7g.large --name-pattern web*"
    assert run_and_collect("benchmark_hosts", "instance_id", hosts_cmd) == [None, "i-1"]
    rule = "--namespace AWS/EC2 --metric CPUUtilization --statistic Maximum --threshold 50 --period-seconds 60"
    assert run_and_collect(
        "alarms",
        "maximum",
        f"evaluate-alarm --metrics {metrics_path} {rule} --periods 3",
    ) == [53.0]
    stats_cmd = f"export-metric-statistics --metrics {metrics_path} --run-time 2026-02-10T11:03 --period-seconds 120"
    assert run_and_collect("statistics", "average", stats_cmd) == [50.5, 52.0]
    assert run_and_collect(
        "found_files", "path", f"search-bucket --source {listing_path} --term heap"
    ) == ["a", "a/Heap.log"]


def test_failure_prints_one_line_error_and_returns_nonzero(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "check-tags",
                "--instances",
                f"{tmp_path}/absent",
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert capsys.readouterr().err.endswith(
        f"error: no ec2_instances data at {tmp_path}/absent\n"
    )


def test_parser_handles_flags_lists_and_required_options():
    parse = cli.build_parser().parse_args
    assert parse(
        ["export-azure-portfolio", "--source", "a", "--output", "b", "--running-only"]
    ).running_only
    assert parse(
        ["build-vendor-report", "--patterns", "a", "b", "--output", "c"]
    ).patterns == ["a", "b"]
    with pytest.raises(SystemExit):
        parse(["export-azure-portfolio", "--source", "a"])


def test_every_job_and_query_is_documented():
    root = Path(__file__).parent.parent
    readme = (root / "README.md").read_text()
    analyses_doc = (root / "docs/analyses.md").read_text()
    assert [
        job for job in cli.JOBS if job.__name__.replace("_", "-") not in readme
    ] == []
    assert [name for name in all_queries() if f"`{name}`" not in analyses_doc] == []


def test_list_prints_query_descriptions(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["memory_alarm_stream"].startswith(
        "The episodes of the high-memory alarm"
    )
