"""Test chunked reading and writing of WARC archives. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from fleetmeter.errors import JobError
from fleetmeter.llm import warc
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import frame, rows, utc, write_files

NOON = utc("2026-02-10T12:00")


def pages(spark, records):
    return with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", records)
    )


def sha1(payload: bytes) -> str:
    return hashlib.sha1(payload).hexdigest()


def resource(payload: bytes, digest_input: bytes | None = None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(digest_input or payload).digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:%b" % digest
    return b"%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header,
        len(payload),
        payload,
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    html_bodies = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "\r\n\r\nWARC/1.1\r\n",
        random_text(0, 300_000),
    ]
    records = [
        (page_id, f"https://example.test/{page_id}", html)
        for page_id, html in enumerate(html_bodies)
    ]
    records += [
        records[5],
        (None, None, "é" * 500),
        (6, "https://example.test/ä b\r\nWARC-Type: revisit", "other"),
    ]
    archive_dir = str(tmp_path / "my archives 100%")
    assert (
        warc.write_archives(
            warc.build_page_chunks(pages(spark, records), NOON, chunk_bytes=333),
            archive_dir,
        )
        == 10
    )

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in set(records)]
    expected_revisits = {None: ("revisit", 5), 4: ("revisit", 5)}
    actual = rows(warc.resolve_records(warc.read_chunks(spark, archive_dir)))
    assert {row[:5] for row in actual} == {
        (
            page_id,
            len(payload),
            sha1(payload),
            *expected_revisits.get(page_id, ("response", None)),
        )
        for page_id, payload in payloads
    }
    assert len(actual) == 10 and (actual[0][5], actual[7][5][21:]) == (
        "about:blank",
        "%C3%A4%20b%0D%0AWARC-Type:%20revisit",
    )
    with pytest.raises(JobError, match="not empty"):
        warc.write_archives(warc.build_page_chunks(pages(spark, []), NOON), archive_dir)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        warc.write_archives(
            warc.build_page_chunks(pages(spark, []), NOON), str(tmp_path)
        )
        == 0
    )
    assert rows(warc.resolve_records(warc.read_chunks(spark, str(tmp_path)))) == []


def test_record_serialization_and_running_digests(spark, tmp_path):
    warc.write_archives(
        warc.build_page_chunks(pages(spark, [(7, "http://a.test/", "hello")]), NOON),
        f"{tmp_path}/first",
    )
    (archive,) = tmp_path.glob("first/*")
    header, block = gzip.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 5"
    assert block.split(b"\r\n\r\n") == [http_header, b"hello", b""]
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 2026-02-10T12:00:00Z" in header and header.endswith(
        b"Content-Length: %d" % (len(block) - 4)
    )

    chunks_df = warc.read_chunks(spark, f"{tmp_path}/first", chunk_bytes=2)
    assert rows(chunks_df, "chunk_no", "chunk", "running_digest", "is_last") == [
        (0, b"he", sha1(b"he"), False),
        (1, b"ll", sha1(b"hell"), False),
        (2, b"o", sha1(b"hello"), True),
    ]
    warc.write_archives(
        warc.restore_record_order(chunks_df.repartition(3)), f"{tmp_path}/copy"
    )
    assert [gzip.decompress(copy.read_bytes()) for copy in tmp_path.glob("copy/*")] == [
        gzip.decompress(archive.read_bytes())
    ]
    with pytest.raises(PythonException, match="incomplete or out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), f"{tmp_path}/broken")
    assert rows(warc.read_chunks(spark, f"{tmp_path}/broken")) == []


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (resource(b"payload")[:-6], "cut off"),
        (resource(b"payload", b"other"), "digest"),
        (b"junk", "no record header"),
    ],
)
def test_reads_third_party_archives_and_rejects_corrupt_records(
    spark, tmp_path, damaged, complaint
):
    write_files(
        tmp_path,
        {
            "good/a.warc": resource(b"one") + resource(b""),
            "bad/a.warc": resource(b"one") + damaged,
        },
    )
    assert rows(
        warc.read_chunks(spark, f"{tmp_path}/good"), "record_type", "chunk"
    ) == [("resource", b""), ("resource", b"one")]
    with pytest.raises(PythonException, match=complaint):
        warc.read_chunks(spark, f"{tmp_path}/bad").count()


def test_reading_large_record_uses_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(gzip.compress(resource(bytes(2**27)), 1))
    path_batches = iter(
        [pa.record_batch({"file_path": [(tmp_path / "huge.warc.gz").as_uri()]})]
    )
    tracemalloc.start()
    total_bytes = sum(
        len(chunk)
        for columns in warc._read_warc_files(warc.CHUNK_BYTES, path_batches)
        for chunk in columns["chunk"]
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == 2**27 and peak_memory < 2**24
