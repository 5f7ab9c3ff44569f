"""Test the raw file readers. All file contents are synthetic."""

import csv
import gzip
import json
from random import Random

import pytest

from fleetmeter.errors import MissingSourceError
from fleetmeter.operators.lookup import BROADCAST_LIMIT_SETTING
from fleetmeter.plans.azure_usage import build_size_lookup
from fleetmeter.plans.peaks import instance_peaks
from fleetmeter.sources.aws_replies import (
    read_api_logs,
    read_instances,
    read_metric_points,
)
from fleetmeter.sources.azure_sizes import read_size_entries
from fleetmeter.sources.csv_files import CsvFiles, open_csv
from fleetmeter.sources.documents import mentioning, parse_documents, read_documents
from fleetmeter.sources.objects import read_listing, read_objects
from fleetmeter.sources.tables import read_table, stream_table
from tests.support import frame, pairs, rows, utc, write_files, write_parquet


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, setting, limit):
    setting(BROADCAST_LIMIT_SETTING, limit)
    input_dir = write_files(
        tmp_path,
        {
            "plain file.csv": '\N{BYTE ORDER MARK}id,"note, long",id\r\n1,"say ""hi"", twice",9\r\n\r\n2\r\n',
            "deep/packed.csv.gz": gzip.compress(b"other,Key\nx, 3 ,surplus\n"),
            "foreign.csv": "other\nx\n",
        },
    )
    files = open_csv(spark, [input_dir])
    columns = {"id": ["id", "key"], "note": ["note, long"]}
    assert rows(files.records(columns, ignore_case=True), "id", "note", "line_no") == [
        (None, None, 2),
        (" 3 ", None, 2),
        ("1", 'say "hi", twice', 2),
        ("2", "", 4),
    ]
    assert rows(files.lacking(columns), "missing_columns") == [
        ("id,note",),
        ("id,note",),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    text = "\n".join(["number", *map(str, range(2, 2_000))])
    files = open_csv(spark, [write_files(tmp_path, {"a.csv": text, "b.csv": text})])
    assert files.lines.rdd.getNumPartitions() > 10
    expected = sorted([(line_no, str(line_no)) for line_no in range(2, 2_000)] * 2)
    assert rows(files.records({"number": ["number"]}), "line_no", "number") == expected


def test_parsed_csv_fields_match_written_values(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    rng = Random(1)
    records = [
        ["".join(rng.choices('ab",\\ ', k=rng.randrange(7))) for _ in "xy"]
        for _ in range(500)
    ]
    with (tmp_path / "quoted.csv").open("w", newline="") as file:
        csv.writer(file).writerows([["x", 'y,"y'], *records])
    write_files(tmp_path, {"stray.csv": 'x\n5" disk\nplain\n3" disk\n'})

    parsed_df = open_csv(spark, [str(tmp_path)]).records({"x": ["x"], "y": ['y,"y']})
    assert rows(parsed_df.filter("y IS NOT NULL"), "x", "y") == sorted(
        map(tuple, records)
    )
    assert rows(parsed_df.filter("y IS NULL"), "line_no", "x") == [
        (2, '5" disk'),
        (3, "plain"),
        (4, '3" disk'),
    ]


@pytest.mark.parametrize("length", [100, 30_000])
def test_unclosed_quote_consumes_only_its_own_line(spark, length):
    note = "x," + "y" * length
    lines = [("f", 1, "id,note"), ("f", 2, f'1,"{note}'), ("f", 3, "2,plain")]
    records = CsvFiles.from_lines(frame(spark, "export_lines", lines)).records(
        {"id": ["id"], "note": ["note"]}
    )
    assert rows(records, "id", "note") == [("1", note), ("2", "plain")]


def test_selects_column_subset_from_wide_csv_files(spark, tmp_path):
    def make_csv(column_ids: range) -> str:
        return "\n".join(
            ",".join(f"{prefix}{column_id}" for column_id in column_ids)
            for prefix in "cv"
        )

    files = open_csv(
        spark,
        [
            write_files(
                tmp_path,
                {"a.csv": make_csv(range(300)), "b.csv": make_csv(range(200, 5, -1))},
            )
        ],
    )
    records = files.records({"early": ["c3"], "late": ["c150"], "absent": ["x"]})
    assert rows(records, "early", "late", "absent") == [
        (None, "v150", None),
        ("v3", "v150", None),
    ]


def test_parses_large_fields_and_ignores_excess_delimiters(spark):
    large_field = 'a", ' * 100_000
    lines = [
        ("f", 1, "id,note"),
        ("f", 2, '1,"' + large_field.replace('"', '""') + '",x'),
        ("f", 3, "2" + "," * 100_000),
    ]
    records = CsvFiles.from_lines(frame(spark, "export_lines", lines)).records(
        {"id": ["id"], "note": ["note"]}
    )
    assert rows(records, "id", "note") == [("1", large_field), ("2", "")]


def test_file_matching_multiple_patterns_is_read_once(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "id\n1\n", "b.csv": "id\n2\n"})
    files = open_csv(spark, [f"{input_dir}/*.csv", f"{input_dir}/a.csv", input_dir])
    assert rows(files.records({"id": ["id"]}), "id", "line_no") == [("1", 2), ("2", 2)]


def test_glob_patterns_filter_ingested_files(spark, tmp_path):
    paths = [
        "in/a1.csv",
        "in/ab.csv",
        "in/a1.csv.bak",
        "in/deep/a2.csv",
        "input/a3.csv",
    ]
    table = write_parquet(
        tmp_path / "lines.parquet", "export_lines", [(path, 1, "id") for path in paths]
    )

    def get_matching_paths(*patterns: str) -> list[str]:
        return [
            path
            for (path,) in rows(open_csv(spark, patterns, table).lines, "file_path")
        ]

    assert get_matching_paths("in/a[0-9].csv", "*/*/a?.csv") == [
        "in/a1.csv",
        "in/deep/a2.csv",
    ]
    assert get_matching_paths("in") == sorted(paths[:4])
    with pytest.raises(MissingSourceError, match="no file matches out/$"):
        get_matching_paths("in/", "out/")


def test_reads_documents_from_arrays_envelopes_single_objects_and_jsonl(
    spark, tmp_path
):
    def make_resource(location: str) -> dict:
        return {"type": "vm", "location": location}

    write_files(
        tmp_path,
        {
            "replies/list.json": json.dumps(
                [make_resource("a"), make_resource("b")], indent=2
            ),
            "replies/envelope.json": json.dumps(
                {"count": 1, "data": [make_resource("c")]}
            ),
            "replies/single.json": json.dumps(make_resource("d")),
            "replies/lines.jsonl": "\n".join(
                json.dumps(make_resource(location)) for location in "ef"
            ),
            "replies/deep/more.jsonl.gz": gzip.compress(
                f"{json.dumps(make_resource('g'))}\n\n".encode() * 2
            ),
        },
    )
    for source, expected in (("replies", "abcdefgg"), ("replies/lines.jsonl", "ef")):
        documents = parse_documents(
            read_documents(spark, str(tmp_path / source), "azure_resource"),
            "azure_resource",
        )
        assert rows(documents, "location") == [(location,) for location in expected]
        assert len(set(rows(documents, "doc_id"))) == len(expected)


def test_prefilter_keeps_values_with_unicode_escapes(spark):
    states = ["failed", r"f\u0061iled", "active"]
    docs = [
        (doc_id, "capacity_reservation", f'{{"State": "{state}"}}')
        for doc_id, state in enumerate(states)
    ]
    matched_df = parse_documents(
        mentioning(frame(spark, "resource_docs", docs), "failed"),
        "capacity_reservation",
    )
    assert rows(matched_df, "doc_id", "State") == [(0, "failed"), (1, "failed")]


def test_reads_saved_instance_listings_and_metric_statistics(spark, tmp_path):
    instance = {
        "InstanceId": "i-1",
        "InstanceType": "m7a.large",
        "Placement": {"AvailabilityZone": "us-east-2a"},
        "LaunchTime": "2026-01-01T00:00:00+00:00",
        "CpuOptions": {"CoreCount": 2, "ThreadsPerCore": 1},
        "Tags": [{"Key": "Name", "Value": "web"}],
    }
    listing = json.dumps(
        {"Reservations": [{"OwnerId": "1", "Instances": [instance]}]}, indent=2
    )
    datapoints = [
        {"Timestamp": f"2026-02-{day}T11:00:00+00:00", "Maximum": 9.5 - int(day)}
        for day in ("01", "02")
    ]
    statistics = json.dumps({"Label": "CPUUtilization", "Datapoints": datapoints})
    write_files(
        tmp_path,
        {"a.json": listing, "again.json": listing, "metrics/i-1/cpu.json": statistics},
    )

    instances = read_instances(spark, f"{tmp_path}/*.json")
    assert instances.dtypes == frame(spark, "ec2_instances", []).dtypes
    assert rows(instances, "launch_time", "tags") == [
        (utc("2026-01-01"), pairs(("Name", "web")))
    ]
    points = read_metric_points(spark, f"{tmp_path}/metrics/*/*.json", "Maximum")
    peaks = instance_peaks(instances, points, utc("2026-02-03"))
    assert rows(peaks, "uuid", "region", "max_cpu_pct") == [("i-1", "us-east-2", 7.5)]


def test_reads_saved_cloudtrail_events(spark, tmp_path):
    message = json.dumps({"awsRegion": "us-east-2"})
    event = {
        "EventId": "e-1",
        "EventName": "RunInstances",
        "EventTime": "2026-01-01T01:00:00+01:00",
    }
    write_files(
        tmp_path,
        {"events.json": json.dumps({"Events": [event | {"CloudTrailEvent": message}]})},
    )
    logs = read_api_logs(spark, f"{tmp_path}/events.json").drop("received_at")
    assert rows(logs) == [
        ("e-1", utc("2026-01-01"), "us-east-2", "RunInstances", message)
    ]


def test_reads_azure_sizes_from_sku_and_mapping_files(spark, tmp_path):
    skus = [
        {"name": "listed", "capabilities": [{"name": "vCPUs", "value": "8"}]},
        {"name": "mapped"},
    ]
    input_dir = write_files(
        tmp_path,
        {
            "skus.json": json.dumps(skus),
            "map.csv": "size,vcpus\nlisted,1\nmapped,2\n mapped ,4.9\nx\n",
        },
    )
    entries = read_size_entries(spark, f"{input_dir}/skus.json", f"{input_dir}/map.csv")
    assert rows(build_size_lookup(entries)) == [
        ("listed", 8, "sku"),
        ("mapped", 4, "map"),
    ]
    assert rows(read_size_entries(spark, None, None)) == []


def test_reads_directory_files_as_objects(spark, tmp_path):
    write_files(
        tmp_path, {"my results/run 1/perf.txt": b"caf\xe9", "my results/other.txt": "x"}
    )
    objects = read_objects(spark, f"{tmp_path}/my results/", "perf.txt")
    assert rows(objects, "object_key", "size_bytes", "content") == [
        ("my results/run 1/perf.txt", 4, "caf�")
    ]


@pytest.mark.parametrize(
    "read",
    [
        lambda spark, path: read_table(spark, path, "aws_usage"),
        lambda spark, path: stream_table(spark, path, "api_logs"),
        lambda spark, path: read_documents(spark, path, "gcp_asset"),
        lambda spark, path: read_size_entries(spark, path, None),
        lambda spark, path: open_csv(spark, [f"{path}/*.csv"]),
        lambda spark, path: read_instances(spark, f"{path}/*.json"),
        read_objects,
        read_listing,
    ],
)
def test_missing_source_error_includes_path(spark, tmp_path, read):
    with pytest.raises(MissingSourceError, match="absent"):
        read(spark, str(tmp_path / "absent"))
