"""Test polar decomposition, spectral divide-and-conquer and whitening against LAPACK and exact integer arithmetic."""

import math

import numpy as np
import pytest

from fleetmeter.errors import JobError
from fleetmeter.llm import queries, spectral
from fleetmeter.llm.spectral import leading_eigenpairs, polar_factor
from fleetmeter.llm.whitening import MAX_DIMENSIONS, Moments, Whitening
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_dir, frame, rows, write_parquet

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
SPECTRA = {
    "one": [3.0],
    "zero": [0.0] * 4,
    "equal": [2.0] * 5,
    "even steps": np.arange(65.0),
    "low rank": [7.0, 1.0, *[0.0] * 30],
    "clusters": [*[5.0] * 10, *(1 + 1e-13 * np.arange(10)), *[-2.0] * 3],
    "graded": np.logspace(0, -18, 40),
    "huge": 1e200 * np.arange(1.0, 9.0),
    "wide": np.random.default_rng(0).exponential(size=200),
}


def random_rotation(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size))).Q


def correlated_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    return (
        rng.standard_normal((count, dim)) @ rng.standard_normal((dim, dim)) + 1000
    ).astype(np.float32)


@pytest.mark.parametrize("condition", [1, 1e6, 1e14])
def test_polar_decomposition_has_orthogonal_and_positive_semidefinite_factors(
    condition,
):
    matrix = (
        random_rotation(30, 1)
        * np.geomspace(1, condition, 30)
        @ random_rotation(30, 2)
        / condition
    )
    factor = polar_factor(matrix)
    assert factor.T @ factor == pytest.approx(np.eye(30), abs=1e-13)
    assert factor.T @ matrix == pytest.approx(matrix.T @ factor, abs=1e-13)
    assert np.linalg.eigvalsh(factor.T @ matrix).min() > -1e-15


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(3))
def test_eigenpairs_are_accurate_to_double_precision(name, seed):
    spectrum = np.sort(SPECTRA[name])[::-1]
    size = len(spectrum)
    tolerance = 1e-12 * np.abs(spectrum).max()
    matrix = random_rotation(size, seed) * spectrum @ random_rotation(size, seed).T
    for count in (4, size):
        eigenvalues, eigenvectors = leading_eigenpairs((matrix + matrix.T) / 2, count)
        assert np.abs(eigenvalues - spectrum[:count]).max() <= tolerance
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
            <= tolerance
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
            < 1e-13
        )


@pytest.mark.parametrize(
    "matrix", [[[2, 1, 0], [1, 2, 1], [0, 1, 2]], np.pad(np.ones((2, 2)), (0, 3))]
)
def test_handles_shift_equal_to_eigenvalue(matrix):
    eigenvalues, _ = leading_eigenpairs(np.array(matrix, float), 9)
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(matrix)[::-1], abs=1e-14)


def test_splits_only_leading_subspaces(monkeypatch):
    sizes = []
    monkeypatch.setattr(
        spectral,
        "polar_factor",
        lambda matrix: sizes.append(len(matrix)) or polar_factor(matrix),
    )
    leading_eigenpairs(np.cov(correlated_vectors(500, 64).T), 4)
    assert sizes[0] == 64 and len(sizes) < 16


def test_whitens_valid_vectors_and_returns_null_for_invalid_vectors(spark):
    valid_vectors = [*correlated_vectors(300, 6).tolist(), *[[1000.0] * 6] * 150]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 0, 0, 0, 0],
        [math.nan] * 6,
        [-math.inf] * 6,
        [1.0] * 5,
        [1.0] * 50_000,
    ]
    df = with_conflicting_columns(
        frame(spark, EMBEDDING_SCHEMA, enumerate(valid_vectors + invalid_vectors))
    ).selectExpr("*", "0 whitened", "0 vector")
    whitening = Whitening.fit(df.repartition(7))
    result_df = whitening.apply(df)
    assert result_df.columns == df.columns
    whitened = [vector for _, vector in rows(result_df, "vec_id", "whitened")]
    assert whitened[len(valid_vectors) :] == [None] * len(invalid_vectors)
    assert whitening.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(np.transpose(valid_vectors), bias=True))[::-1]
    )
    assert np.cov(
        np.transpose(whitened[: len(valid_vectors)]), bias=True
    ) == pytest.approx(np.eye(6), abs=1e-9)
    assert (
        Moments.of(result_df, "whitened").identity_error()
        < 1e-9
        < whitening.moments.identity_error()
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[0, 0, 0], [1, 2, 3], [2, 4, 6]], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    df = frame(spark, EMBEDDING_SCHEMA, enumerate(vectors))
    whitening = Whitening.fit(df)
    assert len(whitening.explained) == components
    assert Moments.of(whitening.apply(df), "whitened").identity_error() < 1e-12
    write_parquet(tmp_path / "embeddings.parquet", EMBEDDING_SCHEMA, enumerate(vectors))
    assert len(
        queries.whitened_components(spark, str(tmp_path)).collect()
    ) == components * len(vectors)


@pytest.mark.parametrize("count", [0, 50])
def test_saved_model_transforms_unseen_vectors_identically(spark, tmp_path, count):
    fitted = Whitening.fit(
        frame(
            spark, EMBEDDING_SCHEMA, enumerate(correlated_vectors(count, 6).tolist())
        ),
        components=3,
    )
    fitted.save(spark, f"{tmp_path}/whitening.npz")
    loaded = Whitening.load(spark, f"{tmp_path}/whitening.npz")
    unseen_df = frame(
        spark, EMBEDDING_SCHEMA, enumerate([*correlated_vectors(4, 6).tolist(), None])
    )
    assert rows(loaded.apply(unseen_df)) == rows(fitted.apply(unseen_df))
    assert (
        loaded.moments.count == count
        and loaded.explained.tolist() == fitted.explained.tolist()
    )


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(JobError, match="dimensions"):
        Whitening.fit(
            frame(spark, EMBEDDING_SCHEMA, [(1, [0.0] * (MAX_DIMENSIONS + 1))])
        )


@pytest.mark.parametrize("planted", [False, True])
def test_query_matches_numpy_reference(spark, tmp_path, planted):
    edge_cases = [
        (None, [1001.0] * 5),
        (7, None),
        (8, [math.inf] * 5),
        *[(900, [999.5] * 5)] * 40,
    ]
    write_parquet(
        tmp_path / "embeddings.parquet",
        EMBEDDING_SCHEMA,
        [*enumerate(correlated_vectors(80, 5).tolist(), 10), *edge_cases],
    )
    input_dir = str(tmp_path) if planted else data_dir("sf0.01")
    records = rows(queries.load(spark, input_dir, "embeddings"), "vec_id", "embedding")
    vec_ids, vectors = zip(
        *(
            (vec_id, vector)
            for vec_id, vector in records
            if vector and np.isfinite(vector).all()
        )
    )
    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct_vectors = np.unique(quantized, axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    deviations = np.square(
        len(distinct_vectors) * quantized - distinct_vectors.sum(axis=0)
    ).sum(axis=1)

    result = rows(queries.whitened_components(spark, input_dir))
    assert len(result) == 4 * len(vec_ids)
    for component in (1, 2, 3, 4):
        actual_ids, _, counts, actual_deviations, whitened, explained, errors = zip(
            *(row for row in result if row[1] == component)
        )
        expected = (
            (quantized - distinct_vectors.mean(axis=0))
            @ axes[:, -component]
            / np.sqrt(variances[-component])
        )
        assert (actual_ids, set(counts), list(actual_deviations)) == (
            vec_ids,
            {len(distinct_vectors)},
            deviations.tolist(),
        )
        assert whitened == pytest.approx(
            expected * np.sign(expected @ whitened), abs=1e-9
        )
        assert list(set(explained)) == [
            pytest.approx(variances[-component] / variances.sum(), rel=1e-12)
        ]
        assert max(errors) < 1e-12
