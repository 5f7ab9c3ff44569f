"""A persistent trigram index for searching a bucket's object keys without a full scan.

Keys are sorted and stored in blocks. A trigram's posting list holds the blocks that contain it. Adjacent keys share
most of their trigrams, so this is much smaller than one posting per key. A search intersects the posting lists of
each term's trigrams, then checks the keys in the candidate blocks.

An update appends added and removed keys as +1 and -1 delta entries, both indexed the same way. A key is live if its
entries sum to 1, so existing data is never rewritten. After many updates, compaction rebuilds the index in a
subfolder and publishes a small pointer file that redirects subsequent readers and writers to it.
"""

import zlib
from collections.abc import Sequence
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    lower,
    when,
)

from fleetmeter.filesystem import FileSystem
from fleetmeter.functions.text import trimmed
from fleetmeter.operators.lookup import Lookup, get_broadcast_limit
from fleetmeter.operators.parsing import evaluate_once
from fleetmeter.plans.listing import MIN_TERM_LENGTH, get_visible_nodes
from fleetmeter.sinks.appended_table import AppendOnlyTable

KEYS_PER_BLOCK = 128
# Number of consecutive blocks per `shelf` partition. A search reads only the partitions with candidate blocks.
BLOCKS_PER_PARTITION = 2**12
# Postings are bucketed by a hash of the n-gram's first two characters, so even minimum-length terms can prune buckets.
NGRAM_BUCKETS = 16

_NGRAM_SIZE = 3


class SearchIndex:
    """A trigram index at `folder`. Supports one writer at a time; interrupted updates are safe to retry."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        block_keys: int = KEYS_PER_BLOCK,
        shelf_blocks: int = BLOCKS_PER_PARTITION,
    ):
        self.spark = spark
        self.folder = folder
        self.block_keys = block_keys
        self.shelf_blocks = shelf_blocks
        self._files = FileSystem(spark)
        self.entries, self.postings = self._current_tables()

    @property
    def updates(self) -> int:
        """The number of committed updates, i.e. those with fully written postings. Compaction resets it to one."""
        return self.postings.batch_count()

    def keys(self) -> DataFrame:
        """Return every live `object_key` in the index."""
        return _get_live_keys(self.entries.read().filter(col("batch") <= self.updates))

    def update(self, added_df: DataFrame, removed_df: DataFrame) -> None:
        """Add and remove `object_key` values, storing only net changes. A key in both inputs is removed."""
        self._index_new_entries()
        requested_df = added_df.selectExpr("object_key", "1 AS wanted").union(
            removed_df.selectExpr("object_key", "0")
        )
        stored_df = self.entries.read().select("object_key", "change")
        if self.updates:
            # For small updates, semi-join first so that only stored entries for the requested keys are shuffled.
            key_lookup = Lookup.measure(
                requested_df.groupBy("object_key").agg(F.min("wanted").alias("wanted"))
            )
            requested_df = key_lookup.frame
            if key_lookup.size_bytes <= get_broadcast_limit(self.spark):
                stored_df = key_lookup.attach(stored_df, ["object_key"], "left_semi")
        combined_df = requested_df.unionByName(stored_df, allowMissingColumns=True)
        changes_df = combined_df.groupBy("object_key").agg(
            expr("int(min(wanted) - coalesce(sum(change), 0)) AS change")
        )
        changes_df = changes_df.filter("change != 0 AND object_key IS NOT NULL")
        if self.updates and changes_df.isEmpty():
            return
        sorted_df = changes_df.repartitionByRange("object_key").sortWithinPartitions(
            "object_key"
        )
        with_block_df = sorted_df.withColumn(
            "block", expr(f"monotonically_increasing_id() DIV {self.block_keys}")
        )
        entries_df = with_block_df.withColumn(
            "shelf", expr(f"block DIV {self.shelf_blocks}")
        )
        self.entries.append(entries_df, str(self.updates + 1), ["shelf"])
        self._index_new_entries()

    def compact(self) -> None:
        """Merge all updates into one, dropping removed keys. Old files are retained for in-flight searches."""
        self._index_new_entries()
        if self.updates > 1:
            subfolder = f"compacted/{uuid4().hex}"
            keys_df = self.keys()
            compacted_index = SearchIndex(
                self.spark,
                f"{self.folder}/{subfolder}",
                self.block_keys,
                self.shelf_blocks,
            )
            compacted_index.update(keys_df, keys_df.limit(0))
            self._files.publish_text(
                f"{self.folder}/current/{len(self._pointers()):010d}.txt", subfolder
            )
            self.entries, self.postings = self._current_tables()

    def search(self, terms: Sequence[str]) -> DataFrame:
        """Return the results for each `term`, equivalent to running `listing.search` on the indexed keys."""
        matches_df = self._matching(
            [term for term in terms if len(term) >= MIN_TERM_LENGTH]
        )
        if short_terms := sorted(
            {term for term in terms if len(term) < MIN_TERM_LENGTH}
        ):
            matches_df = matches_df.unionByName(
                self.keys().withColumn("term", explode(lit(short_terms)))
            )
        return get_visible_nodes(matches_df, "term")

    def candidates(self, terms: Sequence[str]) -> DataFrame:
        """Return each block that contains all trigrams of at least one term, with the matching `terms`."""
        ngrams_by_term = {
            term: _extract_ngrams(lowercase_term)
            for term, lowercase_term in self._case_folded(terms).items()
        }
        term_ngrams = [
            (term, ngram, len(ngrams))
            for term, ngrams in ngrams_by_term.items()
            for ngram in ngrams
        ]
        term_ngrams_df = self.spark.createDataFrame(
            term_ngrams, "term string, piece string, pieces int"
        )
        postings_df = self.postings.read().filter(
            _postings_filter({ngram for _, ngram, _ in term_ngrams})
        )
        exploded_df = postings_df.withColumn(
            "piece", expr(f"explode(array(gram, left(gram, {MIN_TERM_LENGTH})))")
        )
        grouped_matches = exploded_df.join(broadcast(term_ngrams_df), "piece").groupBy(
            "batch", "shelf", "block", "term", "pieces"
        )
        candidates_df = grouped_matches.agg(
            count_distinct("piece").alias("found")
        ).filter("found = pieces")
        return candidates_df.groupBy("batch", "shelf", "block").agg(
            collect_list("term").alias("terms")
        )

    def entries_to_test(self, terms: Sequence[str]) -> DataFrame:
        """Return the entries in the candidate blocks, with one row per entry and potentially matching `term`."""
        block_lookup = Lookup.measure(self.candidates(terms))
        batch_partitions = (
            block_lookup.frame.groupBy("batch").agg(collect_set("shelf")).collect()
        )
        partition_filters = [
            (col("batch") == batch_id) & col("shelf").isin(partitions)
            for batch_id, partitions in batch_partitions
        ]
        entries_df = self.entries.read().filter(
            reduce(or_, partition_filters, lit(False))
        )
        return block_lookup.attach(entries_df, ["batch", "shelf", "block"]).withColumn(
            "term", explode("terms")
        )

    def _pointers(self) -> list[str]:
        return [
            name
            for name in self._files.names(f"{self.folder}/current")
            if name.endswith(".txt")
        ]

    def _current_tables(self) -> tuple[AppendOnlyTable, AppendOnlyTable]:
        folder = self.folder
        location_schema = "batch int, shelf bigint, block bigint"
        if pointers := self._pointers():
            folder += "/" + self._files.read_text(f"{folder}/current/{max(pointers)}")
        return (
            AppendOnlyTable(
                self.spark,
                f"{folder}/entries",
                f"object_key string, change int, {location_schema}",
            ),
            AppendOnlyTable(
                self.spark,
                f"{folder}/postings",
                f"gram string, folder int, {location_schema}",
            ),
        )

    def _matching(self, terms: Sequence[str]) -> DataFrame:
        path = _normalize_key(col("object_key"))
        return _get_live_keys(
            self.entries_to_test(terms).filter(path.contains(lower("term"))), "term"
        )

    def _index_new_entries(self) -> None:
        for batch_id in range(self.updates + 1, self.entries.batch_count() + 1):
            entries_df = self.entries.read().filter(col("batch") == batch_id)
            paths_df = evaluate_once(
                entries_df, path=_normalize_key(col("object_key"))
            ).filter(length("path") >= MIN_TERM_LENGTH)
            # Include the trailing bigram so that every two-character substring is a prefix of some n-gram.
            positions_df = paths_df.withColumn(
                "at",
                expr(f"explode(sequence(1, length(path) + 1 - {MIN_TERM_LENGTH}))"),
            )
            ngrams_df = positions_df.selectExpr(
                f"substring(path, at, {_NGRAM_SIZE}) AS gram", "shelf", "block"
            ).distinct()
            bucketed_df = ngrams_df.withColumn(
                "folder",
                expr(f"crc32(left(gram, {MIN_TERM_LENGTH})) % {NGRAM_BUCKETS}"),
            )
            sorted_df = bucketed_df.hint("rebalance", "folder").sortWithinPartitions(
                "folder", "gram", "block"
            )
            self.postings.append(sorted_df, str(batch_id), ["folder"])

    def _case_folded(self, terms: Sequence[str]) -> dict[str, str]:
        """Lowercase the terms in Spark, since Python's Unicode tables may differ from those used on the keys."""
        terms_df = self.spark.range(1).select(
            explode(lit(list(terms)).cast("array<string>")).alias("term")
        )
        return dict(terms_df.select("term", lower("term")).collect())


def _normalize_key(key: Column) -> Column:
    """Trim and lowercase an object key, returning null for folder markers."""
    return when(~trimmed(key).endswith("/"), lower(trimmed(key)))


def _extract_ngrams(term: str) -> set[str]:
    return {
        term[start : start + _NGRAM_SIZE]
        for start in range(max(len(term) - _NGRAM_SIZE, 0) + 1)
    }


def _postings_filter(ngrams: set[str]) -> Column:
    """Build a filter for `ngrams` that enables partition pruning and min/max data skipping in the sorted files."""
    buckets = {
        zlib.crc32(ngram[:MIN_TERM_LENGTH].encode()) % NGRAM_BUCKETS for ngram in ngrams
    }
    prefix_filters = [
        col("gram").startswith(ngram)
        for ngram in sorted(ngrams)
        if len(ngram) < _NGRAM_SIZE
    ]
    return col("folder").isin(sorted(buckets)) & reduce(
        or_, prefix_filters, col("gram").isin(sorted(ngrams))
    )


def _get_live_keys(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        entries_df.groupBy(*group_cols, "object_key")
        .agg(F.sum("change").alias("held"))
        .filter("held > 0")
        .drop("held")
    )
