"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, struct, xxhash64

from fleetmeter.llm.arrays import (
    ArrowColumn,
    Ragged,
    lengths_to_bounds,
    matrix_to_list_array,
    ragged_ranges,
    split_words,
)
from fleetmeter.llm.crowds import split_skewed_buckets
from fleetmeter.llm.linking import (
    BLOCK_ROWS,
    Tile,
    group_exact_duplicates,
    link_classes,
    select_representatives,
    span_classes,
)
from fleetmeter.llm.sparse_join import filter_kept_documents
from fleetmeter.llm.tasks import Columns, map_chunks

# An odd 64-bit multiplier: the fractional part of the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Chunk size small enough to keep the n-gram hashes in the CPU cache across all permutations.
_SIGNATURE_BYTES = 2**20
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets are a candidate pair if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding within `max_hashes` that achieves `recall` at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                miss_probability = 1 - threshold**rows
                return cls(
                    (
                        math.ceil(math.log(1 - recall, miss_probability))
                        if miss_probability
                        else 1
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, sets: Ragged, seed: int) -> np.ndarray:
        """Return one row of band hashes per set. The hashes of empty sets are not meaningful."""
        values = (sets.values >> np.uint64(32)).astype(np.uint32)
        non_empty = sets.lengths > 0
        multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=self.rows * self.bands, dtype=np.uint32
            )
            | 1
        )
        minhashes = np.zeros((len(multipliers), len(non_empty)), np.uint64)
        starts = sets.bounds[:-1][non_empty]
        permuted = np.empty_like(values)
        for minhash, multiplier in zip(minhashes, multipliers):
            minhash[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        hashes = _mix_hashes(np.arange(self.bands, dtype=np.uint64))[:, None]
        for row in minhashes.reshape(self.rows, self.bands, -1):
            hashes = _mix_hashes(hashes + row)
        return hashes.T.view(np.int64)


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose n-gram sets (n = `words`) have a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id` with `n_links` (directly linked documents, including exact duplicates), `class_id`
    (the smallest id in its connected component), `kept` (whether it has that id) and its input `rows` count.
    Every link is verified on the full sets, stored as 64-bit hashes. A pair exactly at the threshold is found
    with probability `recall`, which increases with similarity. With `count_links=False` the components are the
    same, but `n_links` is omitted and pairs already known to be in the same large component are not verified.

    Text is lowercased, split on ASCII whitespace and never truncated. Text shorter than `words` forms a single
    n-gram, and null or blank text is never linked. Rows that share an id are treated as one document,
    represented by one deterministically chosen text. Rows with a null id are never linked and are reported
    together as one kept row. Other columns are ignored; empty input gives empty output.
    """
    banding = LshBanding.for_recall(threshold, recall, max_hashes)
    texts = documents.selectExpr(
        "CAST(doc_id AS long) AS id", "xxhash64(text) AS fingerprint", "text"
    )
    schema = "id long, fingerprint long, digest binary, bytes long, bands array<long>"
    sketches = map_chunks(
        texts,
        partial(_compute_minhash_sketch, banding, words, seed),
        schema,
        size=_SIGNATURE_BYTES,
    )
    members = group_exact_duplicates(sketches)
    bands = select_representatives(members).select(
        "id", "fingerprint", "bytes", explode("bands").alias("bucket")
    )
    buckets = split_skewed_buckets(
        bands, texts, partial(ngram_sets, words=words), threshold, block_rows
    )
    find_components = link_classes if count_links else span_classes
    components = find_components(
        members,
        buckets,
        texts,
        partial(_find_similar_pairs, words, threshold),
        block_rows,
    )
    return components.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, plus all rows with a null id.

    Among rows that share an id, keep one whose text was used in the comparison, so no near-duplicates remain.
    """
    decisions = jaccard_join(documents, count_links=False, **options).withColumnRenamed(
        "doc_id", "key"
    )
    tiebreaker = struct(col("text").rlike(r"\S").eqNullSafe(True), xxhash64("text"))
    deduplicated = filter_kept_documents(
        documents.filter("doc_id IS NOT NULL"),
        decisions,
        col("doc_id").cast("long"),
        tiebreaker,
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def ngram_sets(texts: ArrowColumn, words: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's n-grams."""
    vocabulary, tokens = split_words(pc.utf8_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that short texts still produce an n-gram and no n-gram spans two texts.
    starts = lengths_to_bounds(tokens.lengths + words)
    padded = np.zeros(starts[-1] + words, np.uint64)
    padded[ragged_ranges(starts[:-1], tokens.lengths).values] = word_hashes[
        tokens.values
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(words):
        hashes = _mix_hashes(hashes + padded[shift : shift + len(hashes)])

    counts = np.maximum(tokens.lengths - words + 1, tokens.lengths > 0)
    positions, bounds = ragged_ranges(starts[:-1], counts)
    ngrams = hashes[positions]
    for start, stop in pairwise(bounds.tolist()):
        ngrams[start:stop].sort()
    is_first = np.ones(len(ngrams), bool)
    is_first[1:] = ngrams[1:] != ngrams[:-1]
    is_first[bounds[:-1][counts > 0]] = True
    return Ragged(ngrams[is_first], lengths_to_bounds(is_first)[bounds])


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _compute_minhash_sketch(
    banding: LshBanding, words: int, seed: int, portion: pa.Table
) -> Columns:
    sets = ngram_sets(portion["text"], words)
    ngrams_per_doc = np.split(sets.values, sets.bounds[1:-1])
    return {
        "id": portion["id"],
        "fingerprint": portion["fingerprint"],
        "digest": [
            xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None
            for ngrams in ngrams_per_doc
        ],
        "bytes": pc.binary_length(portion["text"]),
        "bands": matrix_to_list_array(banding.band_hashes(sets, seed)),
    }


def _find_similar_pairs(
    words: int, threshold: float, tile: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's pairs that meet the Jaccard threshold, counting shared n-grams by incidence matrix products."""
    sets = ngram_sets(tile.nodes["text"], words)
    order = np.argsort(sets.values)
    ngrams = sets.values[order]
    is_repeat = np.concatenate([[False], ngrams[1:] == ngrams[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    doc_indices = sets.owners[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((len(tile.left), len(tile.right)))
    for offset in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        start, stop = np.searchsorted(columns, [offset, offset + _MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(tile.nodes), columns[stop - 1] - offset + 1), np.float32
        )
        incidence[doc_indices[start:stop], columns[start:stop] - offset] = 1
        intersection_sizes += incidence[tile.left] @ incidence[tile.right].T
    union_sizes = (
        sets.lengths[tile.left, None] + sets.lengths[tile.right] - intersection_sizes
    )
    return tile.pairs(intersection_sizes / union_sizes >= threshold)
