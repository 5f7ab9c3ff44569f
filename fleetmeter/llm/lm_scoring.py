"""Document likelihood under a subword unigram model, marginalised over all segmentations.

No piece spans two words, so a document's lattice is the concatenation of its word lattices, and each distinct
word needs only one forward pass. A word-level unigram model is also scored as a baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from fleetmeter.llm.arrays import lengths_to_bounds, split_words
from fleetmeter.llm.lattice import PieceModel
from fleetmeter.llm.tasks import Batches, Columns, map_chunks, map_partitions
from fleetmeter.workspace import working_table

# Additive smoothing constant for the baseline's counts.
SMOOTHING = 0.5
# Capacity of the broadcast word table, in slots and bytes per slot. Longer words take several slots.
MAX_COMMON_WORDS = 2**19
MAX_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class LatticeLanguageModel:
    """Piece probabilities and a table of every training `word` with its `count`."""

    pieces: PieceModel
    end_probability: float
    word_counts: DataFrame
    documents: int
    words: int
    distinct_words: int

    @classmethod
    def learn(
        cls,
        training: DataFrame,
        vocabulary: PieceModel,
        passes: int = 1,
        prior_count: float = 10_000,
    ) -> Self:
        """Count the words in the `text` column and fit the vocabulary's scores to them.

        Runs `passes` iterations of expectation-maximisation, with the vocabulary's scores as a prior of
        `prior_count` pseudo-counts; with 0 passes the scores are used unchanged. The set of pieces is fixed.
        Null text is treated as empty, duplicate rows are all counted, and words are never truncated.
        With no training rows, every word is unknown and the vocabulary's scores are unchanged.
        """
        chunk_counts = map_chunks(
            training.select("text"), _count_words, "word string, count long", size=2**23
        )
        word_counts = working_table(
            chunk_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        num_documents = training.count()
        num_words, num_distinct_words = word_counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()

        pieces, num_pieces = vocabulary, num_words
        for _ in range(passes):
            expected = map_partitions(
                word_counts,
                partial(_compute_expected_piece_counts, pieces),
                "node long, count double",
            )
            totals = (
                expected.groupBy("node").agg(F.sum("count").alias("count")).toArrow()
            )
            counts = np.zeros(len(pieces.log_probabilities))
            counts[totals["node"].to_numpy()] = totals["count"].to_numpy()
            pieces = vocabulary.updated(counts, prior_count)
            num_pieces = counts.sum()
        end_probability = (num_documents + 1) / (num_pieces + num_documents + 2)
        return cls(
            pieces,
            float(end_probability),
            word_counts,
            num_documents,
            num_words,
            num_distinct_words,
        )

    def score(
        self, documents: DataFrame, max_common_words: int = MAX_COMMON_WORDS
    ) -> DataFrame:
        """Return the `doc_id` and full `text` likelihood of every row, including duplicates and rows with a null id.

        Text is ASCII-lowercased, split on ASCII whitespace and followed by an end token; null or empty text has
        only the end token. `n_tokens` is the token count, `n_known` the number of those seen in training, and
        `train_tokens` the training total. `score` is the log10 probability over all segmentations, and `base_score`
        the log10 probability under the smoothed baseline. Other columns are ignored; empty input gives empty output.

        Up to `max_common_words` frequent words are broadcast, and only the rest are looked up with a join. This
        limit does not affect the scores. A very long word costs the same per byte as short words, except for
        runs such as `======` where some piece spans every position: these take one iteration per byte.
        """
        continuation_log_probs = self.pieces.log_probabilities + math.log1p(
            -self.end_probability
        )
        pieces = PieceModel(self.pieces.branches, continuation_log_probs)
        common = documents.sparkSession.sparkContext.broadcast(
            self._common_words(pieces, max_common_words)
        )
        partial_scores = map_chunks(
            documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text"),
            partial(_score_texts, pieces, common),
            "doc_id long, words long, log double, known long, gain double, rare array<string>",
        )
        partial_scores = working_table(
            partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_words = partial_scores.select("row", explode("rare").alias("word")).join(
            self.word_counts, "word"
        )
        rare_stats = rare_words.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )

        end_known = int(self.documents > 0)
        num_tokens = self.words + self.documents
        vocab_size = self.distinct_words + end_known
        unknown_log_prob = math.log10(
            SMOOTHING / (num_tokens + SMOOTHING * (vocab_size + 1))
        )
        gain = expr("gain + coalesce(rare_gain, 0)") + float(
            _log_gain_over_unknown(self.documents)
        )
        return partial_scores.join(rare_stats, "row", "left").select(
            "doc_id",
            (col("words") + 1).alias("n_tokens"),
            (expr("known + coalesce(rare_known, 0)") + end_known).alias("n_known"),
            lit(num_tokens).cast("long").alias("train_tokens"),
            ((col("words") + 1) * unknown_log_prob + gain).alias("base_score"),
            (col("log") / math.log(10) + math.log10(self.end_probability)).alias(
                "score"
            ),
        )

    def _common_words(self, pieces: PieceModel, limit: int) -> pa.Table:
        """Score the most frequent words, cutting off at a frequency bin boundary to avoid a global sort."""
        frequency_bin = floor(4 * log2("count"))
        slots = ceil(octet_length("word") / MAX_COMMON_WORD_BYTES)
        histogram = sorted(
            self.word_counts.groupBy(frequency_bin).agg(F.sum(slots)).collect(),
            reverse=True,
        )
        cumulative_slots = np.cumsum([size for _, size in histogram])
        selected_bins = [
            bin_id
            for (bin_id, _), total in zip(histogram, cumulative_slots)
            if total <= limit
        ]
        common = self.word_counts.filter(
            frequency_bin >= min(selected_bins, default=math.inf)
        )
        schema = "word string, count long, log double"
        return map_chunks(
            common, partial(_score_words, pieces), schema, sized_by="word"
        ).toArrow()


def _log_gain_over_unknown(counts: np.ndarray | int) -> np.ndarray:
    """Return the baseline's log10 probability ratio of a token with the given count to an unknown token."""
    return np.log10(counts / SMOOTHING + 1)


def _count_words(portion: pa.Table) -> Columns:
    words, tokens = split_words(pc.ascii_lower(portion["text"]))
    return {"word": words, "count": np.bincount(tokens.values, minlength=len(words))}


def _compute_expected_piece_counts(
    pieces: PieceModel, batches: Batches
) -> Iterator[Columns]:
    counts = pieces.expected_counts(batches)
    yield {"node": np.flatnonzero(counts), "count": counts[counts > 0]}


def _score_words(pieces: PieceModel, portion: pa.Table) -> Columns:
    log_probs = pieces.word_logs(portion["word"].combine_chunks())
    return {"word": portion["word"], "count": portion["count"], "log": log_probs}


def _score_texts(pieces: PieceModel, common: Broadcast, portion: pa.Table) -> Columns:
    words, tokens = split_words(pc.ascii_lower(portion["text"]))
    indices = pc.index_in(common.value["word"], words.cast(pa.string()))
    matched = common.value.drop_columns("word").filter(indices.is_valid())
    indices = indices.drop_null().to_numpy()
    counts = np.zeros(len(words), np.int64)
    log_probs = np.zeros(len(words))
    counts[indices], log_probs[indices] = (
        matched["count"].to_numpy(),
        matched["log"].to_numpy(),
    )
    log_probs[counts == 0] = pieces.word_logs(words.filter(counts == 0))

    doc_indices = tokens.owners
    is_rare = (counts == 0)[tokens.values]
    rare_counts = np.bincount(doc_indices[is_rare], minlength=len(portion))
    return {
        "doc_id": portion["doc_id"],
        "words": tokens.lengths,
        "log": np.bincount(doc_indices, log_probs[tokens.values], len(portion)),
        "known": tokens.lengths - rare_counts,
        "gain": np.bincount(
            doc_indices, _log_gain_over_unknown(counts)[tokens.values], len(portion)
        ),
        "rare": pa.LargeListArray.from_arrays(
            lengths_to_bounds(rare_counts), words.take(tokens.values[is_rare])
        ),
    }
