"""Read the array in a saved JSON response in parallel, regardless of the response's size or formatting.

Spark's JSON reader assigns a whole document to one task, because a bracket in the middle of a file could be part
of a string. This module instead uses the text reader to split the file into chunks at commas, and records each
chunk's effect on nesting depth for both cases: starting inside and outside a string. A window over these
summaries resolves the parser state at the start of each chunk. The chunks are then split into elements
independently, and an aggregation reassembles the elements that span chunk boundaries.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    first,
    last,
    lit,
    split,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmeter.executors import limit_arrow_batches, ship_package
from fleetmeter.functions.text import trimmed
from fleetmeter.operators.lookup import Lookup
from fleetmeter.sources.saved_files import (
    PREVIEW_LENGTH,
    ParseResult,
    is_line_delimited,
)
from fleetmeter.sources.tables import source_must_exist
from fleetmeter.workspace import LARGE_ROW_PARQUET_OPTIONS, working_table

CHUNK_BYTES = 2**17
# A response without the array is a single document in a single row. Above this size it is reported as unreadable.
DOCUMENT_BYTES = 2**26

# This control character cannot appear unescaped in JSON, so it is a safe element delimiter.
_SEPARATOR = "\x1e"
_ESCAPE_PATTERN = re.compile(rb'\\[\\"]')
_IS_STRUCTURAL = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(int) - np.isin(
    np.arange(256), list(b"]}")
)

_STATE_DELTA_TYPE = "struct<rise: bigint, outer_mark: bigint, outer_bracket: bigint, outer_list: bigint, open_list: bigint>"
_CHUNK_SCHEMA = f"""
    file bigint, chunk bigint, text binary, size bigint, opening string, closing string, quotes bigint,
    outside {_STATE_DELTA_TYPE}, inside {_STATE_DELTA_TYPE}"""
_PART_SCHEMA = "file bigint, saved_at timestamp, listed boolean, begun_in bigint, chunk bigint, text binary"


def read_json_lists(
    spark: SparkSession, source: str, field: str, chunk_bytes: int = CHUNK_BYTES
) -> ParseResult:
    """Read each response's array as rows of consecutive `elements` (JSON strings) with their `saved_at` timestamp.

    A response is either the array itself or an object with the array in its top-level `field`. Any other object
    becomes a single-element row with `listed` set to false. A response with unbalanced brackets or quotes, such as
    a truncated one, produces no rows and is reported as unreadable. Line-delimited files are left to the line reader.
    """
    with source_must_exist(source, "saved replies"):
        segments = spark.read.text(source, lineSep=",", recursiveFileLookup=True).where(
            ~is_line_delimited()
        )
        listing = spark.read.load(source, "binaryFile", recursiveFileLookup=True).where(
            ~is_line_delimited()
        )
    ship_package(spark)
    limit_arrow_batches(spark)
    scanner = _ChunkScanner(field, max(chunk_bytes, 2))
    file_id_expr = "xxhash64(_metadata.file_path) AS file"
    segments = segments.selectExpr(
        file_id_expr, "_metadata.file_block_start AS block", "binary(value) AS text"
    )
    chunks = working_table(
        _map_rows(segments, scanner.note_chunks, _CHUNK_SCHEMA),
        "reply-chunks",
        **LARGE_ROW_PARQUET_OPTIONS,
    )
    files = listing.selectExpr(
        file_id_expr,
        "_metadata.file_path AS saved_as",
        "_metadata.file_modification_time AS saved_at",
    )
    start_states = Lookup.measure(
        _compute_chunk_start_states(chunks.drop("text")).join(files, "file")
    )

    valid_chunks = start_states.attach(
        chunks.select("file", "chunk", "text"), ["file", "chunk"]
    ).where("intact")
    parts = _map_rows(valid_chunks, scanner.cut_chunks, _PART_SCHEMA)
    reassembled = parts.groupBy("file", "saved_at", "listed", "begun_in").agg(
        expr(
            "array_join(sort_array(collect_list((chunk, string(text) AS text))).text, '') AS text"
        )
    )
    elements = array_remove(transform(split("text", _SEPARATOR), trimmed), "")
    invalid_files = start_states.frame.where(
        "NOT intact AND opening IS NOT NULL"
    ).select("saved_as", "opening")
    return ParseResult(
        reassembled.select(elements.alias("elements"), "listed", "saved_at"),
        invalid_files,
    )


def _compute_chunk_start_states(summaries: DataFrame) -> DataFrame:
    """Compute the parser state at the start of each chunk from the state deltas of the preceding chunks in its file.

    `level` is the nesting depth of the array's elements, and `begun_in` is the chunk where the current element started.
    """
    file_window = Window.partitionBy("file").orderBy("chunk")
    preceding, whole_file = (
        file_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    level = when(col("brackets") == "[]", 1).when(
        F.min(expr("depth + outer_list")).over(whole_file) == 2, 2
    )
    states = (
        summaries.withColumn(
            "in_string", coalesce(F.sum("quotes").over(preceding), lit(0)) % 2 == 1
        )
        .withColumn("effect", expr("if(in_string, inside, outside)"))
        .select("*", "effect.*")
        .withColumn("depth", coalesce(F.sum("rise").over(preceding), lit(0)))
        .withColumn(
            "brackets",
            concat(
                first("opening").over(whole_file)[1:1], last("closing").over(whole_file)
            ),
        )
        .withColumn("level", level.otherwise(0))
    )
    ends_in_list = "if(level = 1 OR depth + open_list = 2, true, if(depth + outer_bracket <= 2, false, NULL))"
    is_intact = (
        col("brackets").isin("[]", "{}")
        & (F.sum("quotes").over(whole_file) % 2 == 0)
        & (F.sum("rise").over(whole_file) == 0)
        & (F.min(expr("depth + outer_bracket")).over(whole_file) == 1)
        & ((col("level") > 0) | (F.sum("size").over(whole_file) <= DOCUMENT_BYTES))
    )
    return states.select(
        "file",
        "chunk",
        "in_string",
        "depth",
        "level",
        expr("if(chunk = 0, opening, NULL) AS opening"),
        (
            (col("level") == 0)
            | last(expr(ends_in_list), True).over(preceding).eqNullSafe(True)
        ).alias("in_list"),
        last(expr("if(depth + outer_mark <= level, chunk, NULL)"), True)
        .over(preceding)
        .alias("begun_in"),
        is_intact.alias("intact"),
    )


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist([row], arrow_schema) for row in func(batches)
        ),
        schema,
    )


class _StructuralIndex(NamedTuple):
    """Index of the structural tokens (brackets and commas outside strings), flagging those that open an array
    with the target field name.
    """

    at: np.ndarray
    step: np.ndarray
    opens_list: np.ndarray

    @property
    def level(self) -> np.ndarray:
        """The depth, relative to the chunk start, of the array or object that each token opens, separates or closes."""
        return self.step.cumsum() + (self.step < 0)

    def effect(self) -> dict[str, int | None]:
        depth, level = self.step.cumsum(), self.level
        stays_open = np.minimum.accumulate(depth[::-1])[::-1] == depth
        levels_by_kind = {
            "outer_mark": level,
            "outer_bracket": level[self.step != 0],
            "outer_list": level[self.opens_list],
            "open_list": level[self.opens_list & stays_open],
        }
        return {"rise": self.step.sum()} | {
            name: levels.min() if len(levels) else None
            for name, levels in levels_by_kind.items()
        }


@dataclass(frozen=True)
class _ChunkScanner:
    field: str
    chunk_bytes: int

    def note_chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (file_id, block_start), texts in groupby(
            _reassemble_blocks(batches), key=itemgetter(0)
        ):
            for index, text in enumerate(self._chunks(text for _, text in texts)):
                quote_count, outside, inside = self._scan(text)
                content = text[:-1].strip()
                yield {
                    "file": file_id,
                    "chunk": block_start + index,
                    "text": text,
                    "size": len(text),
                    "opening": content[:PREVIEW_LENGTH].decode(errors="replace"),
                    "closing": content[-1:].decode(errors="replace"),
                    "quotes": quote_count,
                    "outside": outside.effect(),
                    "inside": inside.effect(),
                }

    def cut_chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """For each chunk, yield the continuation of an earlier element, then the elements that start in the chunk."""
        for chunk in (
            row
            for batch in batches
            for i in range(len(batch))
            for row in batch[i : i + 1].to_pylist()
        ):
            text, level, in_list = chunk["text"], chunk["level"], chunk["in_list"]
            tokens = self._scan(text)[2 if chunk["in_string"] else 1]
            depth = tokens.level + chunk["depth"]
            is_list_start = (depth == level) & (
                tokens.opens_list if level == 2 else tokens.step > 0
            )
            boundaries = [
                values[depth <= level].tolist()
                for values in (tokens.at, tokens.step, is_list_start)
            ]
            ends, elements = [*boundaries[0], len(text)], []
            base_row = chunk | {"listed": level > 0}
            if in_list:
                yield base_row | {"text": text[: ends[0]]}
            for offset, depth_delta, opens_list, end in zip(*boundaries, ends[1:]):
                in_list = opens_list if depth_delta else in_list
                elements.append(text[offset + 1 : end] if in_list else b"")
            if any(elements):
                yield base_row | {
                    "begun_in": chunk["chunk"],
                    "text": _SEPARATOR.encode().join(elements),
                }

    def _chunks(self, texts: Iterator[bytes]) -> Iterator[bytes]:
        """Yield chunks that end with a comma, so escape sequences and multi-byte characters are never split."""
        buffer = b""
        for text in texts:
            buffer, start = buffer + text, 0
            while stop := buffer.find(b",", start + self.chunk_bytes - 1) + 1:
                yield buffer[start:stop]
                start = stop
            buffer = buffer[start:]
        if buffer:
            yield buffer

    def _scan(self, text: bytes) -> tuple[int, _StructuralIndex, _StructuralIndex]:
        """Return the quote count and the structural indexes for a chunk starting outside and inside a string."""
        masked = _ESCAPE_PATTERN.sub(b"__", text)
        codes = np.frombuffer(masked, np.uint8)
        offsets = np.flatnonzero(_IS_STRUCTURAL[codes])
        is_quote = codes[offsets] == ord('"')
        in_string = np.logical_xor.accumulate(is_quote)
        list_starts = [
            match.end() - 1
            for match in re.finditer(
                rb'"%b"\s*:\s*\[' % re.escape(self.field.encode()), masked
            )
        ]
        cases = (offsets[~is_quote & ~in_string], offsets[~is_quote & in_string])
        return is_quote.sum(), *(
            _StructuralIndex(
                positions,
                _DEPTH_DELTA[codes[positions]],
                np.isin(positions, list_starts),
            )
            for positions in cases
        )


def _reassemble_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Concatenate consecutive segments from the same file block, appending a comma to each segment."""
    for batch in filter(len, batches):
        file_ids = batch["file"].to_numpy()
        block_starts = batch["block"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1])
                | (block_starts[1:] != block_starts[:-1])
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            joined = pc.binary_join(
                pa.ListArray.from_arrays(
                    [start, stop], batch["text"].cast(pa.binary())
                ),
                b",",
            )
            yield (int(file_ids[start]), int(block_starts[start])), joined[
                0
            ].as_py() + b","
