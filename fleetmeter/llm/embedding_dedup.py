"""Near-duplicate embedding detection, with candidates filtered on binary codes and verified in double precision.

Random-hyperplane LSH assigns the codes to cells in several hash tables. Within a cell, the codes' confidence
bounds prune nearly all pairs. Full vectors are shuffled only for the remaining candidate pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, explode, expr, size

from fleetmeter.llm import linking
from fleetmeter.llm.arrays import ArrowColumn
from fleetmeter.llm.cells import CellIndex
from fleetmeter.llm.components import find_local_roots
from fleetmeter.llm.rotation_codes import QuantizedCodes
from fleetmeter.llm.tasks import Batches, Columns, map_groups, map_partitions
from fleetmeter.workspace import working_table

_SKETCH_SCHEMA = "id long, fingerprint long, digest binary, bytes long, dimensions int, code binary, cells array<long>"
_MAX_COMPONENTS_PER_BATCH = 2**20
# Longer vectors are not sampled, so that the driver holds at most 32 KiB for each sampled row.
_MAX_SAMPLE_DIMENSIONS = 4096


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    confidence: float = 5.0,
    cell_rows: int = 256,
    block_rows: int = linking.BLOCK_ROWS,
    seed: int = 0,
    sample_rows: int = 1024,
) -> DataFrame:
    """Link the rows (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    Returns one row per `vec_id` with `n_links` (the number of directly linked vectors), `component_id` (the smallest
    id in its connected component) and `kept` (whether it has that id). No pair below the threshold is linked. At
    any table size, a pair exactly at the threshold shares a cell with probability `recall`; the bounds are
    `confidence` standard errors wide. The cells are centred on at most `sample_rows` distinct vectors, which
    affects only performance.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked, and
    neither are vectors of different dimensions. Long vectors are not truncated and use memory proportional to their
    length. Identical vectors are all linked to each other. Rows that share an id are treated as one item, represented
    by one of their vectors, chosen deterministically. Rows with a null id are never linked and are reported as a
    single kept row. Other columns are ignored, and empty input produces empty output.
    """
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long) AS id",
        "xxhash64(embedding, size(embedding)) AS fingerprint",
        "embedding",
    )
    num_rows = embeddings.count()
    index = CellIndex.for_recall(num_rows, cell_rows, threshold, recall).centred_on(
        _sample_unit_vectors(vectors, num_rows, sample_rows)
    )
    members = linking.group_exact_duplicates(
        map_partitions(vectors, partial(_compute_sketches, index, seed), _SKETCH_SCHEMA)
    )

    cell_codes = linking.select_representatives(members).select(
        "id", "dimensions", "code", explode("cells").alias("cell")
    )
    slice_counts = cell_codes.groupBy("cell").agg(
        ceil(count("*") / block_rows).alias("slices")
    )
    block_assignments = (
        cell_codes.join(
            working_table(slice_counts.filter("slices > 1"), "crowded-cells"),
            "cell",
            "left",
        )
        .withColumn("block", linking.get_slice_id(col("slices")))
        .withColumn("other", expr("explode(sequence(0, coalesce(slices, 1) - 1))"))
    )
    candidate_buckets = map_groups(
        linking.assign_tiles(block_assignments.drop("slices")),
        ["dimensions", "cell", "first", "second"],
        partial(_bucket_candidates, threshold, confidence),
        "bucket long, id long, bytes long",
    )
    verify_pairs = partial(_find_similar_pairs, threshold, confidence)
    components = linking.link_classes(
        members,
        working_table(candidate_buckets, "suspects"),
        vectors,
        verify_pairs,
        block_rows,
        ["dimensions", "code"],
    )
    return components.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "kept"
    )


def _sample_unit_vectors(
    vectors: DataFrame, num_rows: int, sample_rows: int
) -> np.ndarray:
    """Sample unit vectors of the most common dimension by hash, deduplicating to avoid biasing the mean."""
    candidates = vectors.filter(size("embedding").between(1, _MAX_SAMPLE_DIMENSIONS))
    candidates = candidates.filter(
        col("fingerprint") % (num_rows // sample_rows + 1) == 0
    ).dropDuplicates(["fingerprint"])
    sample = candidates.orderBy("fingerprint").limit(sample_rows).toArrow()["embedding"]
    lengths = pc.list_value_length(sample).to_numpy()
    dimensions = np.bincount(lengths, minlength=1).argmax()
    matrix = _to_scaled_matrix(
        sample.filter(pa.array(lengths == dimensions)), dimensions
    )
    matrix = matrix[_is_valid_vector(matrix)]
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_valid_vector(matrix: np.ndarray) -> np.ndarray:
    return np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)


def _to_scaled_matrix(vectors: ArrowColumn, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    values = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    matrix = values.reshape(len(vectors), dimensions)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))[1]
    )


def _group_by_dimension(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
        for dimensions in np.unique(lengths).tolist():
            positions = np.flatnonzero(lengths == dimensions)
            chunk_size = _MAX_COMPONENTS_PER_BATCH // (dimensions + 1) + 1
            for start in range(0, len(positions), chunk_size):
                yield dimensions, batch.take(positions[start : start + chunk_size])


def _compute_sketches(
    index: CellIndex, seed: int, batches: Batches
) -> Iterator[Columns]:
    for dimensions, rows in _group_by_dimension(batches):
        matrix = _to_scaled_matrix(rows["embedding"], dimensions)
        is_valid = _is_valid_vector(matrix)
        rows, invalid_rows, matrix = (
            rows.filter(is_valid),
            rows.filter(~is_valid),
            matrix[is_valid],
        )
        null_columns = dict.fromkeys(
            ("digest", "bytes", "dimensions", "code", "cells"),
            [None] * len(invalid_rows),
        )
        yield {
            "id": invalid_rows["id"],
            "fingerprint": invalid_rows["fingerprint"],
            **null_columns,
        }
        if len(rows):
            unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            yield {
                "id": rows["id"],
                "fingerprint": rows["fingerprint"],
                "digest": list(map(xxhash.xxh3_128_digest, matrix)),
                "bytes": np.full(len(rows), matrix[0].nbytes),
                "dimensions": np.full(len(rows), dimensions),
                "code": QuantizedCodes.of(unit_vectors, seed).as_binary(),
                "cells": index.cell_lists(unit_vectors, seed),
            }


def _find_candidate_pairs(
    threshold: float, confidence: float, tile: linking.Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that may meet the similarity threshold according to their quantized codes."""
    codes = QuantizedCodes.from_binary(
        tile.nodes["code"], tile.nodes["dimensions"][0].as_py()
    )
    return tile.pairs(codes.may_reach(tile.left, tile.right, threshold, confidence))


def _bucket_candidates(
    threshold: float, confidence: float, key: tuple, batches: Batches
) -> Iterator[Columns]:
    """Emit one bucket per connected component of candidates, to avoid emitting every pair in a large cluster."""
    tile = linking.Tile.of(batches)
    roots = find_local_roots(
        len(tile.nodes), *_find_candidate_pairs(threshold, confidence, tile)
    )
    candidate_indices = np.flatnonzero(np.bincount(roots)[roots] > 1)
    yield {
        "bucket": roots[candidate_indices]
        ^ (xxhash.xxh3_64_intdigest(repr(key).encode()) >> 1),
        "id": tile.nodes["id"].take(candidate_indices),
        "bytes": np.full(len(candidate_indices), key[0] * 8),
    }


def _find_similar_pairs(
    threshold: float, confidence: float, tile: linking.Tile
) -> tuple[np.ndarray, np.ndarray]:
    left, right = _find_candidate_pairs(threshold, confidence, tile)
    matrix = _to_scaled_matrix(
        tile.nodes["embedding"], tile.nodes["dimensions"][0].as_py()
    )
    norms = np.linalg.norm(matrix, axis=1)
    dot_products = np.empty(len(left))
    chunk_size = _MAX_COMPONENTS_PER_BATCH // matrix.shape[1] + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        dot_products[chunk] = np.einsum(
            "ij,ij->i", matrix[left[chunk]], matrix[right[chunk]]
        )
    is_similar = dot_products / (norms[left] * norms[right]) >= threshold
    return left[is_similar], right[is_similar]
