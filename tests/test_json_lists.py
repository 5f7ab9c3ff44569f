"""Tests that chunked parsing of JSON responses matches whole-document parsing. All test data is synthetic."""

import gzip
import json
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from fleetmeter.errors import JobError
from fleetmeter.jobs.landing import land_inventory_replies
from fleetmeter.plans.inventory import list_machines
from fleetmeter.queries import inventory
from fleetmeter.sources import json_lists
from fleetmeter.sources.documents import read_documents
from fleetmeter.sources.json_lists import CHUNK_BYTES, read_json_lists
from tests.support import rows, write_files

# Strings that look like JSON delimiters, or terminate early, if quotes and escapes are mishandled.
EDGE_CASE_STRINGS = [
    "]",
    "},{",
    '"',
    "\\",
    '\\"',
    '","items":[',
    "größe 結果 😀",
    "",
    ",",
    "a\nb",
]


def random_json_value(rng: Random, depth: int = 3):
    kind = rng.randrange(4 if depth else 2)
    if kind < 2:
        return rng.choice([EDGE_CASE_STRINGS, [1, -2.5, None, True]][kind])
    values = [random_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return (
        values
        if kind == 2
        else dict(zip(rng.sample(["items", *EDGE_CASE_STRINGS[:3]], 3), values))
    )


def collect_elements(parsed) -> list[str]:
    return sorted(
        json.dumps(json.loads(item))
        for (items,) in rows(parsed.rows, "elements")
        for item in items
    )


def asset(index: int) -> dict:
    data = {
        "name": f"vm-{index}",
        "zone": "zones/europe-west4-a",
        "machineType": "types/n2d-standard-4",
    }
    return {"resource": {"data": data | {"description": "a, b] " * 20}}}


@pytest.mark.parametrize("chunk_bytes", [2, 90, CHUNK_BYTES])
def test_parses_elements_regardless_of_layout_and_chunk_size(
    spark, tmp_path, setting, chunk_bytes
):
    rng, files, expected = Random(chunk_bytes), {}, []
    for i in range(12):
        items = [random_json_value(rng) for _ in range(i * 4)]
        extra_fields = {"before": [{"items": [0]}, 1], 'x"items': [2]}, {
            "after": {"items": [3]},
            "last": [4, 5],
        }
        response = (
            extra_fields[0] | {"items": items} | extra_fields[1] if i % 2 else items
        )
        files[f"{i}.json"] = (
            json.dumps(response, indent=2 if i % 3 else None, ensure_ascii=i < 6) + "\n"
        )
        expected += items
    single_doc = {"name": "one, document", "nested": {"items": [6]}}
    files |= {
        "lone.json": f"\ufeff{json.dumps(single_doc)}",
        "packed.json.gz": gzip.compress(b'{"items" : [7,8]}'),
    }
    setting("spark.sql.files.maxPartitionBytes", "1500")
    setting("spark.sql.files.openCostInBytes", "0")
    parsed = read_json_lists(spark, write_files(tmp_path, files), "items", chunk_bytes)
    assert collect_elements(parsed) == sorted(
        map(json.dumps, [*expected, single_doc, 7, 8])
    )
    assert rows(parsed.unreadable) == []


def test_truncated_or_malformed_responses_yield_no_elements(
    spark, tmp_path, monkeypatch
):
    valid_json = '{"items": [{"a": "x]}"}, [1, 2]], "next": null}'
    invalid_docs = [valid_json[:length] for length in range(1, len(valid_json))]
    invalid_docs += ["<html>", "[1] more", "[1]][2", '{"other": [1, 2, 3]}']
    monkeypatch.setattr(json_lists, "DOCUMENT_BYTES", 20)
    source = write_files(
        tmp_path, {f"{i}.json": text for i, text in enumerate([*invalid_docs, "[9]"])}
    )
    parsed = read_json_lists(spark, source, "items", chunk_bytes=8)
    assert collect_elements(parsed) == ["9"]
    assert len(set(rows(parsed.unreadable, "saved_as"))) == len(invalid_docs)


def test_large_response_is_split_across_tasks_and_matches_jsonl(
    spark, tmp_path, setting
):
    records = [json.dumps(asset(i)) for i in range(40_000)]
    write_files(
        tmp_path,
        {"one.json": f"[{','.join(records)}]", "each.jsonl": "\n".join(records)},
    )
    setting("spark.sql.files.maxPartitionBytes", str(2**21))
    chunks_df = read_json_lists(spark, f"{tmp_path}/one.json", "assets").rows
    assert len([path for path in chunks_df.inputFiles() if "reply-chunks" in path]) > 4
    assert (
        chunks_df.selectExpr("max(length(array_join(elements, ',')))").first()[0]
        < CHUNK_BYTES + 1_000
    )
    json_df, jsonl_df = (
        read_documents(spark, f"{tmp_path}/{name}", "gcp_asset")
        for name in ("one.json", "each.jsonl")
    )
    assert rows(json_df, "body") == rows(jsonl_df, "body")


def test_lands_multiple_document_kinds_and_reports_truncated_response(spark, tmp_path):
    listing = {
        "Reservations": [
            {"ReservationId": "r-1", "Instances": [{"InstanceId": "i-1"}] * 2},
            {},
        ]
    }
    files = {
        "assets.json": json.dumps([asset(1), {}]),
        "listing.json": json.dumps(listing),
        "cut.json": '[{}, {"res',
    }
    source = write_files(tmp_path / "saved", files | {"empty.json": ""})
    data = str(tmp_path / "data")
    for name, kind in (
        ("assets", "gcp_asset"),
        ("listing", "ec2_page"),
        ("empty", "ec2_page"),
        ("cut", "gcp_asset"),
    ):
        landed_df = land_inventory_replies(spark, f"{source}/{name}.json", data, kind)
    assert rows(
        list_machines(landed_df), "cloud", "machine", "size", "reservation_id"
    ) == [
        *[("AWS", "i-1", None, "r-1")] * 2,
        ("GCP", None, None, None),
        ("GCP", "vm-1", "n2d-standard-4", None),
    ]
    assert len(set(rows(landed_df, "doc_id"))) == 3
    assert rows(inventory.gcp_instance_listing(spark, data), "zone") == [
        ("europe-west4-a",)
    ]
    assert rows(spark.read.parquet(f"{data}/notices/resource_replies"), "opening") == [
        ('[{}, {"res',)
    ]
    with pytest.raises(JobError, match="cut.json"):
        read_documents(spark, f"{source}/cut.json", "gcp_asset")


def test_parquet_row_group_size_is_bounded_for_large_listing(spark, tmp_path, setting):
    setting("spark.sql.files.minPartitionNum", "1")
    setting("spark.sql.shuffle.partitions", "1")
    reservations = [
        {"ReservationId": Random(seed).randbytes(500).hex()} for seed in range(12_000)
    ]
    source = write_files(
        tmp_path / "replies", {"all.json": json.dumps({"Reservations": reservations})}
    )
    landed_df = land_inventory_replies(spark, source, f"{tmp_path}/data", "ec2_page")
    assert sum(
        len(json.loads(body)["Reservations"]) for (body,) in rows(landed_df, "body")
    ) == len(reservations)
    input_files = read_json_lists(spark, source, "Reservations").rows.inputFiles()
    chunk_files = [
        urlparse(path).path for path in input_files if "reply-chunks" in path
    ]
    for files in (chunk_files, tmp_path.glob("data/resource_docs.parquet/*/*.parquet")):
        footers = map(pq.read_metadata, files)
        assert (
            max(
                footer.row_group(i).total_byte_size
                for footer in footers
                for i in range(footer.num_row_groups)
            )
            < 2**21
        )
