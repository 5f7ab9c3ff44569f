"""Exact deduplication by length, prefix and digest using Spark built-ins. Duplicate detection shuffles no text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from fleetmeter.llm.sparse_join import flag_possible_matches
from fleetmeter.workspace import working_table


def find_exact_duplicates(
    documents: DataFrame, prefix_bytes: int = 256, digest_all: bool = False
) -> DataFrame:
    """Group identical texts and mark the document with the largest id in each group as kept.

    The first scan records each text's length and first `prefix_bytes` bytes. Prefixes are hashed and grouped only
    for texts that share a length. The second scan fully hashes only the texts that are still duplicate candidates.

    Returns one row per document with `doc_id`, `keep_id`, `group_size` (the number of rows with its text), `kept` and
    `rows` (its own row count). Candidates also get a SHA-256 `digest`; with `digest_all`, every text gets one in the
    same scan.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with the same id and text
    count as one document; an id with several texts counts as several. A null id sorts before any other. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = documents.select("doc_id", _text_to_binary().alias("content")).withColumn(
        "length", length("content")
    )
    prefix = substring("content", 1, prefix_bytes)
    prefixes = working_table(
        texts.select("length", prefix.alias("opening")), "openings"
    )
    duplicate_lengths = _find_duplicate_keys(
        prefixes.groupBy("length").count(), ["length"]
    )
    length_matches = flag_possible_matches(
        prefixes, duplicate_lengths, col("length"), "shared"
    ).filter("shared")
    prefix_counts = working_table(
        length_matches.groupBy("length", xxhash64("opening").alias("prefix")).count(),
        "outlines",
    )
    duplicate_prefixes = _find_duplicate_keys(prefix_counts, ["length", "prefix"])

    keyed_texts = flag_possible_matches(
        texts, duplicate_lengths, col("length"), "shared"
    )
    keyed_texts = keyed_texts.withColumn(
        "prefix", when(col("shared"), xxhash64(prefix))
    )
    is_candidate = expr("shared AND alike")
    digest = when(is_candidate | lit(digest_all), _sha256_digest(col("content"))).alias(
        "digest"
    )
    flagged = flag_possible_matches(
        keyed_texts, duplicate_prefixes, struct("length", "prefix"), "alike"
    )
    digests = working_table(
        flagged.select("doc_id", digest, is_candidate.alias("survives")), "digests"
    )

    candidates = (
        digests.filter("survives")
        .groupBy(*digests.columns)
        .agg(count("*").alias("rows"))
    )
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    grouped_docs = candidates.join(working_table(groups, "groups"), "digest")
    unique_docs = digests.filter("NOT survives").selectExpr(
        "*", "1L AS rows", "doc_id AS keep_id", "1L AS group_size"
    )
    return grouped_docs.unionByName(unique_docs).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "rows",
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate by text, returning one row with all columns for each document that `find_exact_duplicates` keeps."""
    duplicates = find_exact_duplicates(documents, **options).filter(
        "NOT kept OR rows > 1"
    )
    duplicates = working_table(
        duplicates.select("doc_id", "digest", "kept"), "verdicts"
    )
    doc_structs = documents.select("doc_id", struct("*").alias("document"))
    flagged = flag_possible_matches(doc_structs, duplicates, col("doc_id"), "concerned")
    # An id may have several texts, so the join key for the few flagged rows includes the digest.
    candidates = flagged.filter("concerned").select(
        struct(
            "doc_id", _sha256_digest(_text_to_binary("document.text")).alias("digest")
        ).alias("key"),
        "document",
    )
    joined = candidates.dropDuplicates(["key"]).join(
        duplicates.selectExpr("(doc_id, digest) AS key", "kept"), "key", "left"
    )
    unaffected_docs = flagged.filter("NOT concerned").select("document.*")
    return unaffected_docs.union(
        joined.filter("kept IS NOT FALSE").select("document.*")
    )


def _text_to_binary(text: str = "text") -> Column:
    return coalesce(text, lit("")).cast("binary")


def _sha256_digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _find_duplicate_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys shared by multiple texts. The input is pre-aggregated to one row per key with its `count`."""
    return working_table(counts.filter("count > 1").select(*keys), "shared-keys")
