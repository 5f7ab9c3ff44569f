"""PCA whitening: center embeddings, project them onto their principal components and scale each to unit variance.

Spark aggregates the mean and covariance over all vectors. Only these statistics, whose size depends on the
dimensionality alone, are collected to the driver, which runs the eigendecomposition and broadcasts the transform.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, forall, lit, size, when

from fleetmeter.errors import JobError
from fleetmeter.llm.arrays import matrix_to_list_array
from fleetmeter.llm.model_files import load_arrays, save_arrays
from fleetmeter.llm.spectral import EPSILON, leading_eigenpairs
from fleetmeter.llm.tasks import (
    Batches,
    Columns,
    make_arrow_udf,
    map_groups,
    map_partitions,
)

# A covariance matrix of this many dimensions takes 128 MiB.
MAX_DIMENSIONS = 4096

_PERSISTED_FIELDS = ("count", "mean", "covariance", "variances", "axes")


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Compute the moments of the finite, non-empty vectors of the most common length (the shortest on a tie)."""
        finite_df = df.select(col(column).cast("array<double>").alias("vector")).filter(
            is_finite_vector(col("vector"))
        )
        dim_counts = (
            finite_df.groupBy(size("vector").alias("width")).count().filter("width > 0")
        )
        dim, count = dim_counts.orderBy(desc("count"), "width").first() or (0, 0)
        if not count:
            return cls(0, np.zeros(0), np.zeros((0, 0)))
        if dim > MAX_DIMENSIONS:
            raise JobError(
                f"most vectors have {dim} dimensions, and a covariance can have {MAX_DIMENSIONS}"
            )
        vectors = finite_df.filter(size("vector") == dim)
        mean = (
            _sum_batch_matrices(
                vectors, dim, lambda rows: rows.sum(axis=0, keepdims=True)
            )[0]
            / count
        )
        covariance = (
            _sum_batch_matrices(
                vectors, dim, lambda rows: (centered := rows - mean).T @ centered
            )
            / count
        )
        if not np.isfinite(covariance).all():
            raise JobError(
                "the vectors are too large for their covariance to fit into doubles"
            )
        return cls(count, mean, covariance)

    def identity_error(self) -> float:
        """Return the whitening error: the maximum absolute difference between the covariance and the identity."""
        return float(np.abs(self.covariance - np.eye(len(self.mean))).max(initial=0))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the input `moments`, principal components (columns of `axes`) and their `variances`."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", components: int = MAX_DIMENSIONS
    ) -> Self:
        """Fit up to `components` principal components by descending variance, dropping numerically zero variances.

        Vectors are skipped if they are null or empty, contain a null or non-finite element, or are not of the most
        common length, so an oversized outlier has no effect. Duplicate rows are counted each time. Components with
        equal variance get an arbitrary orthonormal basis of their eigenspace. Fewer than two distinct vectors
        produce no components. Other columns are ignored.
        """
        moments = Moments.of(df, column)
        variances, axes = leading_eigenpairs(moments.covariance, components)
        tolerance = (
            len(axes) * EPSILON * variances.max(initial=0)
            + np.square(8 * EPSILON * moments.mean).sum()
        )
        return cls(
            moments, variances[variances > tolerance], axes[:, variances > tolerance]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        count, mean, covariance, variances, axes = load_arrays(
            spark, path, _PERSISTED_FIELDS
        )
        return cls(Moments(int(count), mean, covariance), variances, axes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file, so that later vectors, such as search queries, get the identical transform."""
        fields = vars(self.moments) | vars(self)
        save_arrays(spark, path, **{name: fields[name] for name in _PERSISTED_FIELDS})

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def apply(
        self, df: DataFrame, column: str = "embedding", output_column: str = "whitened"
    ) -> DataFrame:
        """Add or replace `output_column` with the whitened vectors, or null for vectors that `fit` would have skipped."""
        dim = len(self.moments.mean)
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.moments.mean, self.axes / np.sqrt(self.variances))
        )

        def whiten(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_model.value
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            whitened = matrix_to_list_array(
                (_to_numpy_matrix(vectors.drop_null(), dim) - mean) @ projection
            )
            return whitened.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        vector = col(column).cast("array<double>")
        valid_vector = when(
            is_finite_vector(vector) & (size(vector) == dim) & lit(dim > 0), vector
        )
        return df.withColumn(
            output_column,
            make_arrow_udf(df.sparkSession, whiten, "array<double>")(valid_vector),
        )


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its elements are finite numbers."""
    return coalesce(forall(vector, lambda x: F.abs(x) < np.inf), lit(False))


def _sum_batch_matrices(
    vectors: DataFrame, dim: int, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices that `func` returns for each batch, first within partitions and then across them by matrix row."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = sum(func(_to_numpy_matrix(batch["vector"], dim)) for batch in batches)
        if np.ndim(total):
            yield {"row": np.arange(len(total)), "vector": matrix_to_list_array(total)}

    def merge_partial_sums(key: tuple, batches: Batches) -> Iterator[Columns]:
        total = sum(
            _to_numpy_matrix(batch["vector"], dim).sum(axis=0, keepdims=True)
            for batch in batches
        )
        yield {"row": list(key), "vector": matrix_to_list_array(total)}

    schema = "row long, vector array<double>"
    rows = map_groups(
        map_partitions(vectors, sum_partition, schema),
        ["row"],
        merge_partial_sums,
        schema,
    ).toArrow()
    return _to_numpy_matrix(rows.sort_by("row")["vector"].combine_chunks(), dim)


def _to_numpy_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)
