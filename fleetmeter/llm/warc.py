"""Read and write WARC archives as a table of chunks, so that no record has to fit in memory.

A chunk table has one row per `record_id` and `chunk_no`. Every row repeats its record's header fields, and
a record with no payload has one empty chunk. Tasks stream archives through Arrow, so the archives must be on
a file system it supports (a shared mount, HDFS, S3 under any of Hadoop's schemes, or GCS). Tasks use
the host's credentials, not those in the Hadoop configuration.
"""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain, count
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from fleetmeter.errors import JobError
from fleetmeter.executors import locate
from fleetmeter.filesystem import FileSystem
from fleetmeter.functions.periods import as_utc
from fleetmeter.llm.sparse_join import sparse_left_join
from fleetmeter.llm.tasks import (
    DEFAULT_CHUNK_BYTES,
    Batches,
    Columns,
    map_partitions,
    iter_chunks,
)
from fleetmeter.workspace import working_table

CHUNK_BYTES = 2**16

# Maps each column to its WARC header field. Page-ID is an extension that other readers ignore.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "stated_digest": "WARC-Payload-Digest",
    "page_id": "Page-ID",
}
_CHUNK_SCHEMA = ", ".join(f"{name} string" for name in _HEADER_FIELDS) + (
    ", http_head binary, payload_bytes long, chunk_no long, chunk binary, running_digest string, is_last boolean"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_ROW_BYTES = 1024


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per page (`page_id`, `url`, `html`), using the UTF-8 HTML as the payload.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the largest id becomes the response
    record and the others become revisit records. Payloads are never truncated. Null HTML becomes an empty
    payload, a null URL becomes `about:blank`, and null ids sort first. Duplicate rows produce one record, while
    pages that share only an id stay separate. Other columns are ignored. Empty input produces no rows.
    """
    row_hash = md5(to_json(struct("page_id", "url", xxhash64("payload"))))
    records = pages.selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    ).withColumn(
        "record_id",
        regexp_replace(
            row_hash, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
        ),
    )

    content_hash = when(
        length("payload") >= revisit_bytes, unhex(sha2("payload", 256))
    ).alias("content")
    counts = working_table(
        records.groupBy("page_id", "record_id", content_hash).count(), "records"
    )
    by_content = counts.filter("content IS NOT NULL").groupBy("content")
    originals = by_content.agg(
        expr("max(struct(page_id, record_id)).record_id AS original"),
        expr("count(*) AS size"),
    )
    references = counts.join(
        working_table(originals.filter("size > 1"), "originals"), "content", "left"
    ).selectExpr("record_id", "nullif(original, record_id) AS refers_to", "count")
    references = working_table(
        references.filter("refers_to IS NOT NULL OR count > 1").drop("count"),
        "revisits",
    )

    warc_records = sparse_left_join(records, references, "record_id").select(
        expr("if(refers_to IS NULL, 'response', 'revisit') AS record_type"),
        "record_id",
        lit(as_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        "url",
        "refers_to",
        expr("concat('sha1:', sha1(payload)) AS stated_digest"),
        col("page_id").cast("string"),
        format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
        .cast("binary")
        .alias("http_head"),
        expr("if(refers_to IS NULL, length(payload), 0L) AS payload_bytes"),
        "payload",
    )
    chunk_numbers_expr = (
        f"sequence(0L, greatest(payload_bytes - 1, 0) div {chunk_bytes:d})"
    )
    chunk_expr = f"substring(payload, int(chunk_no * {chunk_bytes:d} + 1), int(least({chunk_bytes:d}, payload_bytes)))"
    exploded = warc_records.withColumn("chunk_no", explode(expr(chunk_numbers_expr)))
    return exploded.withColumn("chunk", expr(chunk_expr)).drop("payload")


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Make each record's chunks contiguous and ordered again after a chunk table was shuffled or stored."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(chunks: DataFrame, folder: str) -> int:
    """Write a chunk table to a new directory, with one archive per task and one gzip member per record.

    Each record's chunks must be contiguous and ordered, as returned by `build_page_chunks`, `read_chunks` and
    `restore_record_order`. An archive is moved to its final path only once complete, so failed or repeated
    tasks are safe. Returns the number of records written.
    """
    fs = FileSystem(chunks.sparkSession)
    if fs.names(folder):
        raise JobError(f"{folder} is not empty; archives are written to a new folder")
    fs.make_folder(folder)
    record_counts = map_partitions(
        chunks, partial(_write_warc_file, fs.qualified(folder)), "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_chunks(
    spark: SparkSession, source: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in a directory or glob pattern into a chunk table.

    `running_digest` is the SHA-1 of the payload up to and including the chunk, so on the `is_last` row it covers
    the full payload. The job fails if an archive is truncated or a payload does not match its declared SHA-1.
    """
    files = spark.read.format("binaryFile").load(
        source, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return map_partitions(
        files.select("_metadata.file_path"),
        partial(_read_warc_files, chunk_bytes),
        _CHUNK_SCHEMA,
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Reduce the output of `read_chunks` to one row per record, resolving revisits against their originals.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. A revisit takes
    the payload size and digest read from its original, and the original's page id as `refers_to`.
    All three are null if the original is missing.
    """
    records = chunks.filter("is_last").selectExpr(
        "record_id",
        "record_type",
        "refers_to AS original",
        "url",
        "try_cast(page_id AS long) AS page_id",
        "payload_bytes",
        "running_digest AS payload_digest",
    )
    records = working_table(records, "records")
    payload_columns = ["payload_bytes", "payload_digest"]
    non_revisits = records.filter("record_type IS DISTINCT FROM 'revisit'")
    originals = non_revisits.selectExpr(
        "record_id AS original", "page_id AS refers_to", *payload_columns
    )
    revisits = (
        records.filter("record_type = 'revisit'")
        .drop(*payload_columns)
        .join(originals, "original", "left")
    )
    resolved = non_revisits.unionByName(revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


def _write_warc_file(folder: str, batches: Batches) -> Iterator[Columns]:
    rows = (
        row
        for table in iter_chunks(batches, "chunk", rows=2**12)
        for row in table.to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    fs, path = locate(folder)
    temp_path = f"{path}/_{uuid4().hex}.draft"
    record_count = 0
    with fs.open_output_stream(temp_path, buffer_size=2**20) as archive:
        for record in chain([first_row], rows):
            compressor = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)
            for part in chain(
                [_build_record_header(record)],
                _iter_payload_chunks(record, rows),
                [b"\r\n\r\n"],
            ):
                archive.write(compressor.compress(part))
            archive.write(compressor.flush())
            record_count += 1
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield {"records": [record_count]}


def _build_record_header(row: dict) -> bytes:
    fields = {
        field: quote(row[column], punctuation)
        for column, field in _HEADER_FIELDS.items()
        if row[column] is not None
    }
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    if row["http_head"]:
        message_type = "request" if row["record_type"] == "request" else "response"
        fields["Content-Type"] = f"application/http;msgtype={message_type}"
    fields["Content-Length"] = len(row["http_head"]) + row["payload_bytes"]
    lines = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + row["http_head"]


def _iter_payload_chunks(first_row: dict, rows: Iterator[dict]) -> Iterator[bytes]:
    """Yield the payload chunks of the record that starts at `first_row`, consuming the rest of them from `rows`."""
    remaining_bytes = first_row["payload_bytes"]
    for chunk_no, row in enumerate(chain([first_row], rows)):
        if (row["record_id"], row["chunk_no"]) != (first_row["record_id"], chunk_no):
            break
        yield row["chunk"]
        if not (remaining_bytes := remaining_bytes - len(row["chunk"])):
            return
    raise JobError(
        f"the chunks of record {first_row['record_id']} are incomplete or out of order"
    )


def _read_warc_files(chunk_bytes: int, batches: Batches) -> Iterator[Columns]:
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        fs, path = locate(unquote(uri))
        try:
            with io.BufferedReader(fs.open_input_stream(path), 2**20) as archive:
                yield from _rows_to_column_batches(
                    _iter_archive_rows(archive, chunk_bytes)
                )
        except (OSError, ValueError) as error:
            raise JobError(f"cannot read {uri}: {error}") from error


def _rows_to_column_batches(rows: Iterable[dict]) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for row in chain(rows, [None]):
        if buffer and (row is None or buffered_bytes >= DEFAULT_CHUNK_BYTES):
            yield {
                name: [buffered_row[name] for buffered_row in buffer]
                for name in buffer[0]
            }
            buffer, buffered_bytes = [], 0
        if row:
            buffer.append(row)
            buffered_bytes += len(row["chunk"]) + len(row["http_head"]) + _ROW_BYTES


def _iter_archive_rows(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while header := _read_header(archive, _MAX_HEADER_BYTES):
        if not header.strip():
            continue
        version, *lines = header.decode(errors="replace").split("\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError(f"no record header at {version[:40]!r}")
        record = {
            column: fields.get(field.lower())
            for column, field in _HEADER_FIELDS.items()
        }
        content_length = int(fields["content-length"])
        is_http = fields.get("content-type", "").startswith("application/http")
        record["http_head"] = (
            _read_header(archive, min(content_length, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        record["payload_bytes"] = remaining_bytes = content_length - len(
            record["http_head"]
        )

        digest = hashlib.sha1()
        for chunk_no in count():
            chunk = archive.read(min(chunk_bytes, remaining_bytes))
            if remaining_bytes and not chunk:
                raise ValueError(f"record {record['record_id']} is cut off")
            digest.update(chunk)
            remaining_bytes -= len(chunk)
            progress = {
                "running_digest": digest.hexdigest(),
                "is_last": not remaining_bytes,
            }
            yield record | {"chunk_no": chunk_no, "chunk": chunk} | progress
            if not remaining_bytes:
                break
        _verify_digest(record, digest.digest())


def _read_header(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the next empty line, stopping at `max_bytes`."""
    header = bytearray()
    while line := archive.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _verify_digest(record: dict, digest: bytes) -> None:
    """Check `digest` against the record's declared SHA-1, which may be Base16 or Base32.

    Revisits and transfer-encoded bodies are skipped because their declared digest covers different bytes.
    """
    algorithm, _, expected = (
        (record["stated_digest"] or "").upper().encode().partition(b":")
    )
    is_verifiable = (
        record["record_type"] != "revisit"
        and b"transfer-encoding" not in record["http_head"].lower()
    )
    if (
        algorithm == b"SHA1"
        and is_verifiable
        and expected not in (base64.b16encode(digest), base64.b32encode(digest))
    ):
        raise ValueError(
            f"the payload of record {record['record_id']} does not match its digest"
        )
