import numpy as np
import pytest

from fleetmeter.llm.cells import CellIndex
from fleetmeter.llm.embedding_dedup import find_embedding_duplicates
from fleetmeter.llm.linking import BLOCK_ROWS
from fleetmeter.llm.rotation_codes import QuantizedCodes
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import frame, rows


def embeddings(spark, records):
    return with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<double>", records)
    )


def normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize("block_rows", [24, 512])
def test_duplicates_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.standard_normal((600, 48)))
    near_threshold = vectors_at_cosine(
        base_vectors[:300], rng.uniform(0.945, 0.955, (300, 1)), rng
    )
    cluster = vectors_at_cosine(base_vectors[[300] * 150], 0.975, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_threshold,
                cluster,
                cluster[[0] * 300],
                3 * base_vectors[:20],
            ]
        )
    )
    ids = list(range(-5, len(vectors) - 5))
    result_df = find_embedding_duplicates(
        embeddings(spark, zip(ids, vectors.tolist())),
        cell_rows=32,
        block_rows=block_rows,
    )
    assert rows(result_df) == brute_force_components(
        ids, normalize(vectors) @ normalize(vectors).T >= 0.95
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1.1e300],
        [1e-310, 1e-310],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
        [2.0],
        [3.0],
        [1.0] * 1_500,
    ]
    records = [
        *enumerate(invalid_vectors + valid_vectors),
        (7, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (None, None),
    ]
    degree_and_root = {7: (2, 7), 8: (2, 7), 9: (2, 7), 12: (1, 12), 13: (1, 12)}
    expected = [
        (vec_id, *degree_and_root.get(vec_id, (0, vec_id)))
        for vec_id in [None, *range(15)]
    ]
    assert rows(find_embedding_duplicates(embeddings(spark, records))) == [
        (*row, row[0] == row[2]) for row in expected
    ]
    assert rows(find_embedding_duplicates(embeddings(spark, []))) == []


def test_cosine_estimates_are_unbiased_across_rotations():
    rng = np.random.default_rng(2)
    base_vector = normalize(rng.standard_normal((1, 20)))
    pair = np.vstack([base_vector, vectors_at_cosine(base_vector, 0.7, rng)])
    estimates = [
        QuantizedCodes.of(pair, seed).estimates([0], [1]).item()
        for seed in range(1_000)
    ]
    assert np.mean(estimates) == pytest.approx(
        0.7, abs=3 * np.std(estimates) / np.sqrt(len(estimates))
    )


def test_bounds_keep_similar_pairs_and_prune_unrelated_pairs():
    rng = np.random.default_rng(3)
    base_vectors = normalize(rng.standard_normal((2_000, 64)))
    codes = QuantizedCodes.of(
        np.vstack([base_vectors, vectors_at_cosine(base_vectors, 0.95, rng)]), seed=0
    )
    is_candidate = QuantizedCodes.from_binary(codes.as_binary(), 64).may_reach(
        np.arange(2_000), np.arange(2_000, 4_000), 0.95, 5
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 2_020


@pytest.mark.parametrize("table_rows", [10**3, 10**6, 10**10])
def test_cell_index_maintains_recall_across_table_sizes(table_rows):
    rng = np.random.default_rng(4)
    index = CellIndex.for_recall(table_rows, 256, 0.95, 0.9999)
    base_vectors = normalize(rng.standard_normal((5_000, 64)))
    shares_cell = (
        index.cells(base_vectors, 0)
        == index.cells(vectors_at_cosine(base_vectors, 0.95, rng), 0)
    ).any(axis=1)
    assert shares_cell.mean() >= 0.999


def anisotropic_vectors(
    count: int, mean_cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal((count, 64)) / 8
    return normalize(
        np.sqrt(mean_cosine) * normalize(np.ones(64)) + np.sqrt(1 - mean_cosine) * noise
    )


def test_anisotropic_and_near_centroid_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base_vectors = np.vstack(
        [anisotropic_vectors(1_500, 0.7, rng), anisotropic_vectors(60, 0.94, rng)]
    )
    vectors = np.vstack(
        [
            base_vectors,
            vectors_at_cosine(
                base_vectors[-500:], rng.uniform(0.949, 0.953, (500, 1)), rng
            ),
        ]
    )
    ids = list(range(len(vectors)))
    result_df = find_embedding_duplicates(
        embeddings(spark, zip(ids, vectors.tolist())), cell_rows=64
    )
    assert rows(result_df) == brute_force_components(ids, vectors @ vectors.T >= 0.95)


def test_anisotropy_does_not_skew_cells_or_reduce_recall():
    def fit_index(vectors: np.ndarray) -> CellIndex:
        return CellIndex.for_recall(len(vectors), 256, 0.95, 0.9999).centred_on(
            vectors[:1_024]
        )

    def count_replicated_codes(vectors: np.ndarray) -> int:
        cell_sizes = np.unique(
            fit_index(vectors).cell_lists(vectors, 0).flatten(), return_counts=True
        )[1]
        return cell_sizes @ -(-cell_sizes // BLOCK_ROWS)

    rng = np.random.default_rng(6)
    isotropic, anisotropic = (
        anisotropic_vectors(20_000, cosine, rng) for cosine in (0, 0.7)
    )
    assert count_replicated_codes(anisotropic) <= 2.2 * count_replicated_codes(
        isotropic
    )
    base_cells, neighbor_cells = (
        fit_index(anisotropic).cell_lists(vectors, 0).to_pylist()
        for vectors in (anisotropic, vectors_at_cosine(anisotropic, 0.95, rng))
    )
    assert (
        np.mean(
            [
                not set(left).isdisjoint(right)
                for left, right in zip(base_cells, neighbor_cells)
            ]
        )
        >= 0.999
    )


def test_quantizes_high_dimensional_vectors_without_dense_rotation_matrix():
    rng = np.random.default_rng(7)
    base_vectors = normalize(
        np.vstack([np.eye(1, 50_000), np.ones(50_000), rng.standard_normal(50_000)])
    )
    codes = QuantizedCodes.of(
        np.vstack([base_vectors, vectors_at_cosine(base_vectors, 0.95, rng)]), seed=0
    )
    assert codes.estimates([0, 1, 2], [3, 4, 5]).diagonal() == pytest.approx(
        0.95, abs=0.01
    )
    assert (codes.may_reach(np.arange(3), np.arange(3, 6), 0.95, 5) == np.eye(3)).all()
