"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram's vector is the product of its letters' vectors,
each rotated by its position. A text's profile is the sum of its n-gram vectors. A language's prototype weights
each n-gram by the square root of its frequency, so that rare n-grams are not lost in the noise.
"""

import hashlib
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from typing import Self
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, posexplode

from fleetmeter.errors import JobError
from fleetmeter.executors import locate
from fleetmeter.llm.arrays import (
    ArrowColumn,
    to_string_array,
    lengths_to_bounds,
    matrix_to_list_array,
)
from fleetmeter.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    make_chunked_udf,
    iter_chunks,
)
from fleetmeter.workspace import working_table

UNDETERMINED = "und"
# Prototypes up to this size are sent to the executors: 2,048 languages in the default space.
MODEL_BYTES = 2**26

# Limits on the count matrix size (profiles by distinct n-grams), and on the characters and n-grams per batch.
_MAX_COUNT_CELLS = 2**24
_CHARACTERS = 2**20
_NGRAM_BATCH_SIZE = 64
# Batch sizes for bundling n-gram weights and reading stored prototypes, and the number of prototypes kept per text.
_WEIGHT_BATCH_SIZE = 1024
_PROTOTYPE_BATCH_SIZE = 256
_NUM_NEAREST = 8


@dataclass(frozen=True)
class HypervectorSpace:
    """Encodes n-grams of `order` characters as vectors of size `dimensions`, with one n-gram per letter of a text."""

    dimensions: int = 4096
    order: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 8 or self.order < 2:
            raise ValueError(
                "the dimensions must be a multiple of 8, and the order at least 2"
            )

    def profiles(self, texts: ArrowColumn) -> np.ndarray:
        """Return one profile row per text, all zeros if the text has no letters."""
        profiles = np.zeros((len(texts), self.dimensions))
        for counts, grams in self.count_ngrams(texts, np.arange(len(texts))):
            profiles += self.bundle(counts.astype(np.float32), grams)
        return profiles

    def count_ngrams(
        self, texts: ArrowColumn, group_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a group-by-n-gram count matrix and the corresponding n-grams for each chunk of the texts."""
        strings = to_string_array(texts).to_pylist()
        padding = " " * self.order
        num_groups = group_ids.max() + 1
        joined = f" {padding.join(strings)}{padding}"
        starts = lengths_to_bounds([len(string) + self.order for string in strings])
        chunk_size = min(_CHARACTERS, _MAX_COUNT_CELLS // num_groups)
        for offset in range(0, starts[-1] - self.order, chunk_size):
            window = joined[offset : offset + chunk_size + self.order - 1].encode(
                "utf-32-le"
            )
            positions, codes, grams = self._ngrams(
                _build_symbol_table().take(np.frombuffer(window, "<u4"))
            )
            flat_indices = (
                np.repeat(
                    group_ids * len(grams),
                    np.diff(np.searchsorted(positions, starts - offset)),
                )
                + codes
            )
            yield np.bincount(flat_indices, minlength=num_groups * len(grams)).reshape(
                num_groups, len(grams)
            ), grams

    def bundle(self, weights: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the n-gram vectors for each row of weights.

        A set bit represents -1, so binding is XOR. Letter vectors are rotated by one byte per position.
        """
        alphabet, letter_indices = np.unique(grams, return_inverse=True)
        num_bytes = self.dimensions // 8
        random_bytes = b"".join(
            hashlib.shake_128(f"{self.seed} {symbol}".encode()).digest(num_bytes)
            for symbol in alphabet
        )
        letter_vectors = np.frombuffer(random_bytes, np.uint8).reshape(
            len(alphabet), num_bytes
        )
        rotated = [
            np.roll(letter_vectors, position, axis=1) for position in range(self.order)
        ]
        negative_sums = np.zeros((len(weights), self.dimensions), weights.dtype)
        for start in range(0, len(grams), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            ngram_vectors = np.bitwise_xor.reduce(
                [
                    table[column]
                    for table, column in zip(rotated, letter_indices[batch].T)
                ]
            )
            negative_sums += weights[:, batch] @ np.unpackbits(
                ngram_vectors, axis=1
            ).astype(weights.dtype)
        return weights.sum(axis=1, keepdims=True) - 2 * negative_sums

    def _ngrams(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions, dictionary codes and distinct values of n-grams whose second character is a letter."""
        windows = np.lib.stride_tricks.sliding_window_view(symbols, self.order)
        keys = windows[:, 0].astype(np.int64)
        for column in windows.T[1:]:
            keys *= 2 * sys.maxunicode + 1
            keys += column
        positions = np.flatnonzero(windows[:, 1] > 0)
        codes, distinct_keys = pd.factorize(keys[positions], size_hint=2**13)
        position_by_code = np.empty(len(distinct_keys), np.int64)
        position_by_code[codes] = positions
        return positions, codes, windows[position_by_code]


@dataclass(frozen=True)
class LanguageProfiles:
    """A unit-length prototype for each learned language, in alphabetical order, or the `files` that store them."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray
    files: tuple[str, ...] = ()

    @classmethod
    def learn(
        cls,
        labelled: DataFrame,
        space: HypervectorSpace = HypervectorSpace(),
        max_languages: int | None = None,
        model_bytes: int = MODEL_BYTES,
    ) -> Self:
        """Train on all rows with non-null `text` and `lang`, without deduplicating them.

        Tasks sum integers, so the prototypes do not depend on partitioning. The number of labels is unlimited
        unless `max_languages` is set to guard against using the wrong column. If the prototypes exceed
        `model_bytes`, they stay in shared storage and tasks read them in batches.
        """
        if (
            max_languages
            and labelled.agg(count_distinct("lang")).first()[0] > max_languages
        ):
            raise JobError(f"the labels name more than {max_languages} languages")
        examples = labelled.select("text", "lang").dropna()
        counts = map_partitions(
            examples,
            partial(_count_by_language, space),
            "lang string, gram array<int>, count long",
        )
        weights = counts.groupBy("lang", "gram").agg(
            expr("rint(sqrt(sum(count))) AS weight")
        )
        bundle = partial(_bundle_by_language, space)
        partial_sums = map_partitions(
            weights.sortWithinPartitions("lang"),
            bundle,
            "lang string, profile array<long>",
        )
        components = (
            partial_sums.select("lang", posexplode("profile"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("sum"))
        )
        profiles = components.groupBy("lang").agg(
            expr("sort_array(collect_list((pos, sum))).sum AS profile")
        )
        stored_profiles = working_table(profiles, "prototypes")
        if stored_profiles.count() * space.dimensions * 8 > model_bytes:
            return cls(
                space,
                (),
                np.zeros((0, space.dimensions)),
                tuple(map(unquote, stored_profiles.inputFiles())),
            )
        return cls._of(space, stored_profiles.toArrow())

    @property
    def is_empty(self) -> bool:
        """Whether the model has no languages."""
        return not (self.languages or self.files)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `admixture` for every row, including duplicates and null ids.

        The prediction is the language whose prototype has the highest cosine similarity to the profile of the full,
        untruncated `text`. Ties go to the first language. The score is that similarity, or 0 if it is negative. Texts
        that are null or have no letters get `und` with score 0, as do all texts if the model is empty.
        Other columns are ignored, and empty input gives empty output.

        The admixture is the second-largest coefficient in a least-squares fit of the prototypes to the profile.
        It is near 0 for monolingual text, even among closely related languages, and above 0.5 for an even mix of two.
        For file-backed models, the fit uses the text's eight nearest prototypes.
        """
        return documents.select(
            "doc_id", self._verdict(documents).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep_identified(
        self, documents: DataFrame, min_z_score: float = 3, max_admixture: float = 0.4
    ) -> DataFrame:
        """Filter to rows that `identify` assigns to a single learned language, preserving all columns.

        The score must be more than `min_z_score` standard errors (`dimensions ** -0.5`) above chance, which
        excludes `und`.
        """
        prediction = self._verdict(documents)
        min_score = min_z_score / self.space.dimensions**0.5
        return documents.where(
            (prediction["score"] > min_score)
            & (prediction["admixture"] <= max_admixture)
        )

    def _verdict(self, documents: DataFrame) -> Column:
        schema = "lang_pred string, score double, admixture double"
        return make_chunked_udf(
            documents.sparkSession, self._predict, schema, size=2**18, rows=64
        )(col("text"))

    @classmethod
    def _of(cls, space: HypervectorSpace, table: pa.Table) -> Self:
        table = table.sort_by("lang")
        sums = (
            table["profile"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, space.dimensions)
        )
        return cls(
            space,
            tuple(table["lang"].to_pylist()),
            _normalize_rows(sums.astype(np.float64)),
        )

    def _predict(self, texts: ArrowColumn) -> Columns:
        profiles = self.space.profiles(texts)
        if not self.files:
            return self._compare(profiles)
        predictions = [
            model._compare(profile[None])
            for model, profile in zip(self._nearest(profiles), profiles)
        ]
        return {
            name: np.concatenate([prediction[name] for prediction in predictions])
            for name in predictions[0]
        }

    def _nearest(self, profiles: np.ndarray) -> list[Self]:
        """Return one model per profile, containing its nearest stored prototypes."""
        top_candidates = []
        for filesystem, path in map(locate, self.files):
            for batch in pq.ParquetFile(path, filesystem=filesystem).iter_batches(
                _PROTOTYPE_BATCH_SIZE
            ):
                candidates = pa.concat_tables(
                    [*top_candidates, pa.table(batch)]
                ).sort_by("lang")
                similarities = np.einsum(
                    "td,ld->tl", profiles, self._of(self.space, candidates).prototypes
                )
                nearest_indices = np.argsort(-similarities, kind="stable")[
                    :, :_NUM_NEAREST
                ]
                top_candidates = [candidates.take(np.unique(nearest_indices))]
        return [
            self._of(self.space, candidates.take(indices))
            for indices in nearest_indices
        ]

    def _compare(self, profiles: np.ndarray) -> Columns:
        zeros = np.zeros(len(profiles))
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(profiles),
                "score": zeros,
                "admixture": zeros,
            }
        similarities = np.einsum(
            "td,ld->tl", _normalize_rows(profiles), self.prototypes
        )
        predicted_langs = np.array(self.languages, object)[similarities.argmax(axis=1)]
        predicted_langs[~profiles.any(axis=1)] = UNDETERMINED
        weights = np.sort(
            np.column_stack([zeros, zeros, similarities @ self._unmixing])
        )
        return {
            "lang_pred": predicted_langs,
            "score": similarities.max(axis=1).clip(0, 1),
            "admixture": weights[:, -2],
        }

    @cached_property
    def _unmixing(self) -> np.ndarray:
        return np.linalg.pinv(self.prototypes @ self.prototypes.T, hermitian=True)


def _count_by_language(space: HypervectorSpace, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text"):
        labels = chunk["lang"].combine_chunks().dictionary_encode()
        for counts, grams in space.count_ngrams(
            chunk["text"], labels.indices.to_numpy().astype(np.int64)
        ):
            lang_ids, gram_ids = np.nonzero(counts)
            yield {
                "lang": labels.dictionary.take(lang_ids),
                "gram": matrix_to_list_array(grams[gram_ids]),
                "count": counts[counts > 0],
            }


def _bundle_by_language(space: HypervectorSpace, batches: Batches) -> Iterator[Columns]:
    for batch in (
        input_batch[start : start + _WEIGHT_BATCH_SIZE]
        for input_batch in batches
        for start in range(0, len(input_batch), _WEIGHT_BATCH_SIZE)
    ):
        labels = batch["lang"].dictionary_encode()
        weights = np.zeros((len(labels.dictionary), len(batch)))
        weights[labels.indices.to_numpy(), np.arange(len(batch))] = batch[
            "weight"
        ].to_numpy()
        profiles = space.bundle(
            weights, batch["gram"].flatten().to_numpy().reshape(len(batch), space.order)
        )
        yield {
            "lang": labels.dictionary,
            "profile": matrix_to_list_array(profiles.astype(np.int64)),
        }


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@cache
def _build_symbol_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, negates combining marks and maps the rest to 0."""
    symbols = np.zeros(sys.maxunicode + 1, np.int32)
    for code_point, character in enumerate(map(chr, range(len(symbols)))):
        if character.isalpha():
            symbols[code_point] = ord(character.lower()[0])
        elif character.isprintable() and unicodedata.category(character)[0] == "M":
            symbols[code_point] = -code_point
    return symbols
