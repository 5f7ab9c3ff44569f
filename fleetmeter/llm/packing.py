"""Hierarchical packing of documents into training sequences of several context lengths.

Documents are hash-partitioned by id into pools of a few thousand, which also shuffles the corpus.
Each pool is tokenized and packed independently, so only its last sequence is left partially filled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from fleetmeter.llm.tasks import Batches, Columns, map_groups, iter_chunks
from fleetmeter.llm.tokens import DocumentEncoder
from fleetmeter.operators.lookup import Lookup

POOL_BYTES = 2**22

_PIECE_SCHEMA = """
    doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long,
    window long, step_id long, rank long, ids binary"""
_ROW_BYTES = 64
_BUNDLES_PER_POOL = 4
# Sequence and step ids store a per-pool counter in this many low bits, and the pool id in the high bits.
_NUMBER_BITS = 32


class Piece(NamedTuple):
    """A contiguous span of tokens from one row. Pieces sort by length."""

    length: int
    row: int
    start: int


class Step(NamedTuple):
    """The sequences that the data-parallel ranks process in one training step, all of the same `window` size."""

    window: int
    sequences: tuple[list[Piece], ...]


@dataclass(frozen=True)
class ContextTiers:
    """Packing settings: context lengths, sequences per step, and the padding allowed before a document is split."""

    windows: tuple[int, ...] = (256, 512, 1024, 2048)
    ranks: int = 8
    tolerated_gap: int = 0

    def __post_init__(self):
        if min(self.windows, default=0) < 1 or self.ranks < 1:
            raise ValueError(
                "there must be at least one window and one rank, and windows must hold a token"
            )

    def plan(self, lengths: list[int]) -> Iterator[Step]:
        """Pack rows with the given token counts into steps, starting with the longest tier.

        Each piece is assigned to the shortest tier it fits in. A tier uses pieces from shorter tiers to fill unused
        space and complete its last step. Sequences are grouped into steps by attention cost to avoid stragglers.
        """
        windows = sorted(self.windows, reverse=True)
        pending = sorted(
            Piece(min(windows[0], length - start), row, start)
            for row, length in enumerate(lengths)
            for start in range(0, length, windows[0])
        )
        for window, next_window in zip(windows, [*windows[1:], 0]):
            sequences = []
            while pending and (
                pending[-1].length > next_window or len(sequences) % self.ranks
            ):
                sequences.append(self._fill(pending, window))
            sequences.sort(key=attention_cost, reverse=True)
            yield from (Step(window, group) for group in batched(sequences, self.ranks))

    def _fill(self, pending: list[Piece], capacity: int) -> list[Piece]:
        """Greedily take the longest pieces that fit. If none fits, split the shortest to keep long documents intact."""
        pieces = []
        while capacity and pending:
            if num_fitting := bisect_left(pending, (capacity + 1,)):
                piece = pending.pop(num_fitting - 1)
            elif capacity > self.tolerated_gap:
                length, row, start = pending.pop(0)
                insort(pending, Piece(length - capacity, row, start + capacity))
                piece = Piece(capacity, row, start)
            else:
                break
            pieces.append(piece)
            capacity -= piece.length
        return pieces


def attention_cost(sequence: list[Piece]) -> int:
    """Return the attention cost of a sequence when attention across pieces is masked."""
    return sum(piece.length**2 for piece in sequence)


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    tiers: ContextTiers = ContextTiers(),
    pool_bytes: int = POOL_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`) and pack them into sequences, with each token in exactly one piece.

    Returns one row per piece: `doc_id`, `copy`, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, the sequence's `window`, `step_id` and `rank`, and its token `ids`
    as little-endian 32-bit integers. Sequence and step ids are unique but not consecutive.

    Null or empty text encodes to just the end token, and long texts are split into as many pieces as needed.
    Every row is packed, even if its id is null. Rows that share an id are distinguished by `copy`, and are spread
    across pools if they would overflow one. Ties in length are broken by id, and a pool that reaches four times its
    target size is packed in chunks in id order, so the result is independent of input order and partitioning.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    sorted_texts = _assign_pools(texts, pool_bytes, seed).sortWithinPartitions(
        "pool", "doc_id", "text"
    )
    return map_groups(
        sorted_texts,
        ["pool"],
        partial(_pack_pool, encoder, tiers, 4 * pool_bytes),
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with `ids` padded to its window and piece `lengths` for the attention mask."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("step_id", "rank", "sequence_id", "window").agg(
        sorted_pieces
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        (col("window") * 4).cast("int"),
        lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.withColumns(
        {"lengths": col("pieces.length"), "ids": padded_ids}
    ).drop("pieces")


def _assign_pools(texts: DataFrame, pool_bytes: int, seed: int) -> DataFrame:
    """Assign each row a `pool` and repartition by it. `scattered` flags rows whose id may span several pools."""
    row_bytes = greatest(octet_length("text"), lit(_ROW_BYTES))
    hashed = texts.withColumn(
        "lot", xxhash64(lit(seed), "doc_id", expr("if(doc_id IS NULL, text, NULL)"))
    )
    is_skewed = (count("*") > 1) & (F.sum(row_bytes) > pool_bytes)
    key_stats = hashed.groupBy("lot").agg(
        F.sum(row_bytes).alias("bytes"), is_skewed.alias("crowded")
    )
    total_bytes, has_skew = key_stats.selectExpr(
        "coalesce(sum(bytes), 0)", "any(crowded)"
    ).first()

    bundles = hashed.withColumns(
        {"rows": lit(1).cast("long"), "scattered": isnull("doc_id")}
    )
    if has_skew:
        flagged = Lookup.measure(key_stats.filter("crowded").drop("bytes")).attach(
            bundles, ["lot"], "left"
        )
        # Identical rows have the same hash, so count them and split them into bundles, each with its own salted key.
        row_counts = flagged.filter("crowded").groupBy("lot", "doc_id", "text").count()
        with_bundle_size = row_counts.withColumn(
            "most", ceil(pool_bytes / _BUNDLES_PER_POOL / row_bytes)
        )
        salted = with_bundle_size.withColumn(
            "first", expr("explode(sequence(0, count - 1, most))")
        ).selectExpr(
            "doc_id",
            "text",
            "xxhash64(lot, text, first) lot",
            "least(most, count - first) rows",
            "true scattered",
        )
        bundles = flagged.filter("crowded IS NULL").drop("crowded").unionByName(salted)
    pooled = (
        bundles.withColumn("pool", pmod("lot", lit(total_bytes // pool_bytes + 1)))
        .drop("lot")
        .repartition("pool")
    )
    return pooled.withColumn("row", expr("explode(sequence(1, rows))")).drop(
        "row", "rows"
    )


def _pack_pool(
    encoder: DocumentEncoder,
    tiers: ContextTiers,
    limit: int,
    key: tuple,
    batches: Batches,
) -> Iterator[Columns]:
    base_id = sequence_id = step_id = key[0] << _NUMBER_BITS
    next_copy_ids: dict[int | None, int] = {}
    for chunk in iter_chunks(batches, "text", limit, rows=limit // _ROW_BYTES + 1):
        tokens = encoder.encode(chunk["text"])
        copy_ids = []
        for doc_id, is_scattered in zip(
            chunk["doc_id"].to_pylist(), chunk["scattered"].to_pylist()
        ):
            # If an id spans several pools, each pool numbers its copies from its own base to avoid collisions.
            copy_ids.append(next_copy_ids.get(doc_id, base_id if is_scattered else 0))
            next_copy_ids[doc_id] = copy_ids[-1] + 1

        placements = []
        for step in tiers.plan(tokens.lengths.tolist()):
            for rank, sequence in enumerate(step.sequences):
                offset = 0
                for length, row, start in sequence:
                    placements.append(
                        (
                            row,
                            start,
                            length,
                            sequence_id,
                            offset,
                            step.window,
                            step_id,
                            rank,
                        )
                    )
                    offset += length
                sequence_id += 1
            step_id += 1

        rows, *column_values = np.array(placements).T
        columns = dict(
            zip(
                (
                    "start",
                    "length",
                    "sequence_id",
                    "offset",
                    "window",
                    "step_id",
                    "rank",
                ),
                column_values,
            )
        )
        spans = zip(
            (tokens.bounds[rows] + columns["start"]).tolist(),
            columns["length"].tolist(),
        )
        yield columns | {
            "doc_id": pc.take(chunk["doc_id"], pa.array(rows)),
            "copy": np.array(copy_ids)[rows],
            "doc_tokens": tokens.lengths[rows],
            "ids": [
                tokens.values[span_start : span_start + length].tobytes()
                for span_start, length in spans
            ],
        }
