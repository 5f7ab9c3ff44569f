"""Prefix filtering for skewed LSH band buckets, where a shared template makes dissimilar documents collide.

Under a global n-gram ordering, two sets that meet the similarity threshold must share an n-gram in their prefixes
(Chaudhuri, Ganti and Kaushik, 2006). Here the rarest n-grams sort first. A document whose prefix has only rare
n-grams is moved from its skewed buckets to the small buckets of those n-grams. No similar pair is lost.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr

from fleetmeter.llm.arrays import ArrowColumn, Ragged
from fleetmeter.llm.sparse_join import filter_possible_matches
from fleetmeter.llm.tasks import Columns, map_chunks
from fleetmeter.workspace import working_table

NgramSetBuilder = Callable[[ArrowColumn], Ragged]

_CHUNK_BYTES = 2**20


def split_skewed_buckets(
    buckets: DataFrame,
    texts: DataFrame,
    sets_of: NgramSetBuilder,
    threshold: float,
    max_docs: int,
) -> DataFrame:
    """Split skewed buckets, returning (`bucket`, `id`, `bytes`). Similar documents that shared a bucket still do.

    A bucket is skewed, and an n-gram common, if more than `max_docs` documents share it. The input buckets also need
    a `fingerprint` column to identify each document's row in `texts`. Only texts in skewed buckets are processed.
    """
    bucket_sizes = working_table(
        buckets.groupBy("bucket").count().filter("count > 1"), "bucket-sizes"
    )
    shared_buckets = working_table(
        buckets.join(bucket_sizes, "bucket"), "shared-buckets"
    )
    is_skewed = col("count") > max_docs
    if bucket_sizes.filter(is_skewed).isEmpty():
        return shared_buckets.select("bucket", "id", "bytes")
    skewed_docs = working_table(
        shared_buckets.filter(is_skewed)
        .select("id", "fingerprint", "bytes")
        .distinct(),
        "crowd",
    )
    candidate_texts = filter_possible_matches(
        texts, skewed_docs, col("id")
    ).dropDuplicates(["id", "fingerprint"])
    extract_ngrams = partial(_extract_ngrams, sets_of, threshold)
    schema = "id long, bytes long, prefix int, grams array<long>"
    ngram_sets = map_chunks(
        candidate_texts.join(skewed_docs, ["id", "fingerprint"]),
        extract_ngrams,
        schema,
        size=_CHUNK_BYTES,
    )
    prefixes = working_table(
        _compute_prefix_buckets(working_table(ngram_sets, "crowd-sets"), max_docs),
        "prefixes",
    )

    retained_rows = shared_buckets.filter(is_skewed).join(
        prefixes.filter("reaches_common"), "id", "left_semi"
    )
    band_buckets = (
        shared_buckets.filter(~is_skewed)
        .unionByName(retained_rows)
        .select("bucket", "id", "bytes")
    )
    return band_buckets.union(prefixes.select(explode("buckets"), "id", "bytes"))


def _compute_prefix_buckets(ngram_sets: DataFrame, max_docs: int) -> DataFrame:
    """Return the `buckets` of each document's rare prefix n-grams; `reaches_common` flags prefixes with common ones."""
    ngrams = ngram_sets.select("id", explode("grams").alias("gram"))
    # N-grams that occur in the same set of documents hash to the same bucket.
    ngram_stats = ngrams.groupBy("gram").agg(
        expr("count(*) AS holders"),
        expr("min(id) AS id"),
        expr("bit_xor(xxhash64(id)) AS bucket"),
    )
    rare_ngrams = working_table(
        ngram_stats.filter(col("holders") <= max_docs), "rare-ngrams"
    )
    unique_counts = (
        rare_ngrams.filter("holders = 1").groupBy("id").agg(count("*").alias("unique"))
    )
    shared_ngrams = rare_ngrams.filter("holders > 1").drop("id")
    # Filter out the common n-grams before the join, since they are the hot keys.
    matched_ngrams = filter_possible_matches(ngrams, shared_ngrams, col("gram")).join(
        shared_ngrams, "gram"
    )
    ranked_buckets = matched_ngrams.groupBy("id").agg(
        expr("sort_array(collect_list((holders, bucket))).bucket AS rarest")
    )
    joined = (
        ngram_sets.drop("grams")
        .join(unique_counts, "id", "left")
        .join(ranked_buckets, "id", "left")
        .selectExpr(
            "id",
            "bytes",
            "int(greatest(prefix - coalesce(unique, 0), 0)) AS rest",
            "coalesce(rarest, array()) AS rarest",
        )
    )
    return joined.selectExpr(
        "id",
        "bytes",
        "array_distinct(slice(rarest, 1, rest)) AS buckets",
        "size(rarest) < rest AS reaches_common",
    )


def _extract_ngrams(
    sets_of: NgramSetBuilder, threshold: float, portion: pa.Table
) -> Columns:
    ngram_sets = sets_of(portion["text"])
    # A similar set must share at least this many n-grams. Rounding down is safe: it can only lengthen the prefix.
    min_overlap = np.maximum(np.floor(threshold * ngram_sets.lengths), 1)
    return {
        "id": portion["id"],
        "bytes": portion["bytes"],
        "prefix": (ngram_sets.lengths - min_overlap + 1).astype(np.int32),
        "grams": pa.ListArray.from_arrays(
            ngram_sets.bounds.astype(np.int32), ngram_sets.values.view(np.int64)
        ),
    }
