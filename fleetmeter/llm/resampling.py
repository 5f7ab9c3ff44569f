"""Importance resampling of a corpus to match the distribution of target texts (Xie et al. 2023).

Both are modelled as bags of hashed word n-grams. A document's importance weight is its log-likelihood ratio
under the two models. Taking the top weights after adding Gumbel noise gives a sample without replacement.
Logarithms are stored as integer thousandths, so sums are exact and results are independent of partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    ln,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from fleetmeter.errors import JobError
from fleetmeter.llm.arrays import lengths_to_bounds
from fleetmeter.llm.hashed_ngrams import hash_ngrams
from fleetmeter.llm.model_files import load_arrays, save_arrays
from fleetmeter.llm.sparse_join import flag_possible_matches
from fleetmeter.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    make_chunked_udf,
    iter_chunks,
)
from fleetmeter.operators.ordering import add_row_number
from fleetmeter.workspace import working_table

SCALE = 1000
# The driver stores and broadcasts eight bytes per bucket.
MAX_BUCKETS = 2**22
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-corpus log-likelihood ratios (`gains`) per hash bucket, for n-grams of up to `orders` words."""

    gains: np.ndarray
    orders: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        target: DataFrame,
        buckets: int = 10_000,
        orders: int = 3,
    ) -> Self:
        """Fit the model on n-gram counts from the full `text` of both inputs, with add-one smoothing.

        Duplicate rows are each counted, and null text has no features. An input with no features gets a uniform
        distribution.
        """
        if not 0 < buckets <= MAX_BUCKETS or orders < 1:
            raise JobError(
                f"a model needs 1 to {MAX_BUCKETS} buckets and runs of at least one word"
            )
        raw_counts, target_counts = (
            _count_ngram_buckets(df, buckets, orders) for df in (documents, target)
        )
        ratios = (
            (target_counts + 1.0)
            * float(raw_counts.sum() + buckets)
            / ((raw_counts + 1.0) * float(target_counts.sum() + buckets))
        )
        return cls(
            np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios]), orders
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        gains, orders = load_arrays(spark, path, ("gains", "orders"))
        return cls(gains, int(orders))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file, so later crawls can be scored on the same scale without refitting."""
        save_arrays(spark, path, gains=self.gains, orders=self.orders)

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, text `fingerprint`, `n_words`, `n_features` and `weight` (summed feature gains)."""
        spark = documents.sparkSession
        orders = self.orders
        broadcast_gains = spark.sparkContext.broadcast(self.gains)

        def compute_weights(texts: pa.ChunkedArray) -> Columns:
            gains = broadcast_gains.value
            counts = []
            weight = 0
            for hashes, features in hash_ngrams(texts, orders):
                feature_gains = pc.take(
                    pc.take(gains, hashes % len(gains)), features.values
                )
                weight += np.diff(
                    lengths_to_bounds(feature_gains.to_numpy())[features.bounds]
                )
                counts.append(features.lengths)
            return {"n_words": counts[0], "n_features": sum(counts), "weight": weight}

        weight_udf = make_chunked_udf(
            spark,
            compute_weights,
            "n_words long, n_features long, weight long",
            size=_CHUNK_BYTES,
        )
        keyed = documents.select(
            _document_key().alias("key"), weight_udf(col("text")).alias("totals")
        )
        return keyed.select("key.*", "totals.*")


@dataclass(frozen=True)
class ResampleResult:
    """A corpus and its per-row `scores`: the output of `weigh`, a `score`, and a `rank` for sampled rows."""

    corpus: DataFrame
    scores: DataFrame

    def documents(self) -> DataFrame:
        """Return the sampled rows with all columns. Rows with the same id and text become copies of one such row."""
        sampled_keys = (
            self.scores.filter("rank IS NOT NULL")
            .groupBy(struct("doc_id", "fingerprint").alias("key"))
            .count()
        )
        sampled_keys = working_table(sampled_keys, "drawn")
        keyed = self.corpus.select(
            _document_key().alias("key"), struct("*").alias("document")
        )
        candidates = (
            flag_possible_matches(keyed, sampled_keys, col("key"), "drawn")
            .filter("drawn")
            .dropDuplicates(["key"])
        )
        return (
            candidates.join(sampled_keys, "key")
            .selectExpr("document", "explode(sequence(1, count))")
            .select("document.*")
        )


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
) -> ResampleResult:
    """Sample the top `share` (rounded down) of rows with at least `min_words`, ranked by weight plus Gumbel noise.

    Ranks start at 1, and ties are broken by ascending id. Null and empty texts have weight 0, and long texts are not
    truncated. Duplicate rows are each counted and get consecutive ranks. A null id sorts first and gets the same
    noise as an empty id. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= share <= 1:
        raise JobError(f"cannot draw a share of {share}")
    weights = model.weigh(documents)
    scored = working_table(
        weights.withColumn("score", col("weight") + _gumbel_noise(seed)), "importance"
    )
    is_eligible = col("n_words") >= min_words
    sample_size = math.floor(Fraction(str(share)) * scored.filter(is_eligible).count())
    candidates = scored.filter(is_eligible).withColumn("shortfall", -col("score"))
    ranked = add_row_number(
        candidates, [], ["shortfall", "doc_id", "fingerprint"], "rank"
    ).drop("shortfall")
    with_sample_rank = ranked.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return ResampleResult(
        documents,
        with_sample_rank.unionByName(
            scored.filter(~is_eligible), allowMissingColumns=True
        ),
    )


def _count_ngram_buckets(texts: DataFrame, buckets: int, orders: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(buckets, np.int64)
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            for hashes, features in hash_ngrams(chunk["text"], orders):
                counts += np.bincount(
                    pc.take(hashes % buckets, features.values), minlength=buckets
                )
        yield {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}

    partial_counts = map_partitions(
        texts.select("text"), count_partition, "bucket long, features long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and `doc_id` only, so task retries are deterministic."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-SCALE * ln(-ln(uniform)))


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("fingerprint"))
