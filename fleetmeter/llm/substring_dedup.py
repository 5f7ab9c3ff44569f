"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix arrays.

A single suffix array over the corpus would shuffle one row per byte. Instead, suffixes are partitioned into shards
that can be sorted independently. Suffixes that start with the same window of bytes share an anchor (the partition
key), and adjacent suffixes are shuffled together as one excerpt of the text. Each shard's suffix array is built
bucket by bucket with a difference cover, and adjacent entries that match over a full window are duplicates.

No duplicates are missed. An excerpt is pruned only if its anchor is unique, and identical excerpts are sorted once,
with their count. A skewed anchor whose distinct excerpts exceed the shard size, such as at the edge of a very
common passage, is split recursively using longer anchors, up to the full window length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fleetmeter.errors import JobError
from fleetmeter.llm.anchors import split_into_excerpts
from fleetmeter.llm.arrays import Ragged, lengths_to_bounds, ragged_ranges, raw_bytes
from fleetmeter.llm.sparse_join import flag_possible_matches
from fleetmeter.llm.suffix_array import SuffixSorter
from fleetmeter.llm.tasks import (
    Batches,
    Columns,
    map_chunks,
    map_partitions,
    iter_chunks,
)
from fleetmeter.workspace import working_table

WINDOW_BYTES = 400
ANCHOR_BYTES = 64
SHARD_BYTES = 2**21

# Each recursion level reduces the number of candidate anchors per window by this factor.
_NARROWING = 20
_SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    anchor_bytes: int = ANCHOR_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of `window_bytes` bytes that also occurs elsewhere, in the same text or another.

    Returns each row's `doc_id`, the UTF-8 size of its text as `n_bytes`, the maximal `removed` spans as `start` and
    `length`, and the `kept` bytes. `kept` is binary because a span may end mid-character. All occurrences are removed,
    including the first, and matches never span texts. `anchor_bytes` and `shard_bytes` only affect performance.

    Null text is treated as empty, texts shorter than a window are unchanged, and long texts are not truncated. Each
    row is a separate document regardless of its id, so duplicate rows match each other. Other columns are ignored,
    and empty input produces empty output.
    """
    if min(window_bytes, anchor_bytes, shard_bytes) < 1:
        raise JobError("windows, anchors and shards need at least one byte")
    contents = documents.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("content")
    )
    texts = contents.withColumn(
        "key", struct("doc_id", xxhash64("content").alias("fingerprint"))
    )
    search = _DuplicateSearch(window_bytes, shard_bytes)
    matches = search.repeated_windows(
        texts.withColumn("copies", lit(1).cast("long")), min(anchor_bytes, window_bytes)
    )
    sorted_spans = expr(
        f"sort_array(collect_set((start, windows + {window_bytes - 1} AS length))) AS spans"
    )
    duplicate_spans = working_table(matches.groupBy("key").agg(sorted_spans), "repeats")

    flagged = flag_possible_matches(texts, duplicate_spans, col("key"), "affected")
    affected = (
        flagged.filter("affected")
        .join(duplicate_spans, "key", "left")
        .select("doc_id", "content", "spans")
    )
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"
    unaffected = flagged.filter("NOT affected").selectExpr(
        "doc_id",
        "bigint(length(content)) AS n_bytes",
        f"CAST(array() AS {_SPANS_TYPE}) AS removed",
        "content AS kept",
    )
    return unaffected.union(map_chunks(affected, _remove_spans, schema, "content"))


def decode_remaining_texts(deduplicated: DataFrame) -> DataFrame:
    """Decode the output of `remove_duplicate_substrings` to `doc_id` and `text`, which is empty if nothing remains.

    Partially removed characters are dropped, so the text is valid UTF-8 and fragments of two characters never merge
    into a new one. The input is scanned twice, and rows with no removed spans stay in the JVM.
    """
    unaffected = deduplicated.filter("size(removed) = 0").selectExpr(
        "doc_id", "string(kept) AS text"
    )
    affected = deduplicated.filter("size(removed) > 0").selectExpr(
        "doc_id", "removed.start", "removed.length", "kept"
    )
    return unaffected.union(
        map_chunks(affected, _decode_remaining_bytes, unaffected.schema.toDDL(), "kept")
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    window_bytes: int
    shard_bytes: int

    def repeated_windows(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Find runs of duplicate windows (`key`, `start`, `windows`) in rows of `key`, `content` and `copies`."""
        schema = f"key {dict(texts.dtypes)['key']}, copies bigint, start bigint, length bigint, anchor bigint"
        locate_excerpts = partial(self._locate_excerpts, anchor_bytes=anchor_bytes)
        eligible_texts = texts.filter(F.length("content") >= self.window_bytes).select(
            "key", "content", "copies"
        )
        locations = working_table(
            map_chunks(
                eligible_texts, locate_excerpts, f"{schema}, digest binary", "content"
            ),
            "places",
        )
        anchor_counts = locations.groupBy("anchor").agg(F.sum("copies").alias("copies"))
        shared_anchors = working_table(
            anchor_counts.filter("copies > 1").select("anchor"), "shared-anchors"
        )
        locations = flag_possible_matches(
            locations, shared_anchors, col("anchor"), "shared"
        ).filter("shared")
        excerpts = working_table(
            _collect_distinct_excerpts(texts, locations), "excerpts"
        )

        needs_split = (col("load") > self.shard_bytes) & lit(
            anchor_bytes < self.window_bytes
        )
        shards = (
            excerpts.filter(~needs_split)
            .drop("load")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        matches = map_partitions(
            shards, self._search_shards, "key binary, start bigint, windows bigint"
        )
        if not excerpts.filter(needs_split).isEmpty():
            next_anchor_bytes = (
                self.window_bytes - (self.window_bytes - anchor_bytes) // _NARROWING
            )
            matches = matches.union(
                self.repeated_windows(excerpts.filter(needs_split), next_anchor_bytes)
            )
        matches = working_table(
            matches.toDF("digest", "within", "windows"), "repeated-windows"
        )
        return locations.join(matches, "digest").selectExpr(
            "key", "start + within AS start", "windows"
        )

    def _locate_excerpts(self, texts: pa.Table, anchor_bytes: int) -> Columns:
        content = raw_bytes(texts["content"])
        row, start, windows, anchor = split_into_excerpts(
            content, self.window_bytes, anchor_bytes
        )
        offsets = content.bounds[row] + start
        length = windows + self.window_bytes - 1
        view = content.values.data
        digest = [
            xxh3_128_digest(view[offset : offset + size])
            for offset, size in zip(offsets.tolist(), length.tolist())
        ]
        source_columns = {name: texts[name].take(row) for name in ("key", "copies")}
        return source_columns | {
            "start": start,
            "length": length,
            "anchor": anchor,
            "digest": digest,
        }

    def _search_shards(self, batches: Batches) -> Iterator[Columns]:
        for shard in _regroup_by_anchor(
            iter_chunks(batches, "content", self.shard_bytes)
        ):
            text = raw_bytes(shard["content"])
            starts = ragged_ranges(
                text.bounds[:-1], text.lengths - self.window_bytes + 1
            )
            is_duplicate = SuffixSorter(text.values).repeated(
                starts.values, self.window_bytes
            )
            is_duplicate |= np.repeat(shard["copies"].to_numpy() > 1, starts.lengths)
            match_rows = starts.owners[is_duplicate]
            match_starts = starts.values[is_duplicate]
            row, first, stop = _merge_intervals(
                match_rows, match_starts, match_starts + 1
            )
            yield {
                "key": shard["key"].take(row),
                "start": first - text.bounds[row],
                "windows": stop - first,
            }


def _collect_distinct_excerpts(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the distinct excerpts of non-unique anchors, with their content and their anchor's total bytes (`load`)."""
    distinct_excerpts = locations.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"), F.min(struct("key", "start")).alias("source")
    )
    distinct_excerpts = working_table(distinct_excerpts, "distinct-excerpts")
    anchor_stats = distinct_excerpts.groupBy("anchor").agg(
        F.sum("length").alias("load"), F.sum("copies").alias("occurrences")
    )
    candidates = distinct_excerpts.join(
        working_table(anchor_stats.filter("occurrences > 1"), "loads"), "anchor"
    )
    spans_by_key = candidates.groupBy("source.key").agg(
        collect_list(
            struct("source.start", "length", "anchor", "digest", "copies", "load")
        ).alias("spans")
    )
    spans_by_key = working_table(spans_by_key, "orders")
    sources = (
        flag_possible_matches(texts, spans_by_key, col("key"), "ordered")
        .filter("ordered")
        .dropDuplicates(["key"])
    )
    schema = "key binary, content binary, copies bigint, anchor bigint, load bigint"
    return map_chunks(
        sources.join(spans_by_key, "key").select("content", "spans"),
        _extract_excerpts,
        schema,
        "content",
    )


def _regroup_by_anchor(chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Regroup chunks sorted by anchor so that no anchor spans multiple chunks."""
    buffer = None
    for chunk in chunks:
        buffer = chunk if buffer is None else pa.concat_tables([buffer, chunk])
        anchors = buffer["anchor"].to_numpy()
        if split_index := int(np.searchsorted(anchors, anchors[-1])):
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer is not None:
        yield buffer


def _extract_excerpts(texts: pa.Table) -> Columns:
    content = raw_bytes(texts["content"])
    spans, _, first, stop = _flatten_spans(texts, content)
    excerpts = [
        content.values[start:end].tobytes()
        for start, end in zip(first.tolist(), stop.tolist())
    ]
    return {"key": spans.field("digest"), "content": excerpts} | {
        name: spans.field(name) for name in ("copies", "anchor", "load")
    }


def _remove_spans(texts: pa.Table) -> Columns:
    content = raw_bytes(texts["content"])
    row, first, stop = _merge_intervals(*_flatten_spans(texts, content)[1:])
    run_lengths = np.diff(
        np.column_stack([first, stop]).ravel(), prepend=0, append=len(content.values)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_bounds = np.searchsorted(row, np.arange(texts.num_rows + 1))
    spans = pa.StructArray.from_arrays(
        [first - content.bounds[row], stop - first], ["start", "length"]
    )
    return {
        "doc_id": texts["doc_id"],
        "n_bytes": content.lengths,
        "removed": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
        "kept": Ragged(
            content.values[keep_mask],
            content.bounds - lengths_to_bounds(stop - first)[span_bounds],
        ).as_binary(),
    }


def _decode_remaining_bytes(rows: pa.Table) -> Columns:
    def decode_row(kept_bytes: bytes, starts: list[int], lengths: list[int]) -> str:
        segment_bounds = [
            0,
            *(starts - lengths_to_bounds(lengths)[:-1]),
            len(kept_bytes),
        ]
        return "".join(
            kept_bytes[start:end].decode(errors="ignore")
            for start, end in pairwise(segment_bounds)
        )

    texts = map(
        decode_row, *(rows[name].to_pylist() for name in ("kept", "start", "length"))
    )
    return {"doc_id": rows["doc_id"], "text": list(texts)}


def _flatten_spans(
    texts: pa.Table, content: Ragged
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened `spans`, their row indices, and their start and end offsets in the concatenated content."""
    span_lists = texts["spans"].combine_chunks()
    spans = span_lists.flatten()
    row = pc.list_parent_indices(span_lists).to_numpy()
    first = content.bounds[row] + spans.field("start").to_numpy()
    return spans, row, first, first + spans.field("length").to_numpy()


def _merge_intervals(
    row: np.ndarray, first: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals within each row. Both `first` and `stop` must be sorted ascending."""
    is_new_interval = np.ones(len(row), bool)
    is_new_interval[1:] = (row[1:] != row[:-1]) | (first[1:] > stop[:-1])
    return (
        row[is_new_interval],
        first[is_new_interval],
        stop[np.roll(is_new_interval, -1)],
    )
