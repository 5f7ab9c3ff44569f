"""Test importance resampling against a pure-Python reference implementation. All texts are synthetic."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.errors import JobError
from fleetmeter.llm import queries
from fleetmeter.llm.hashed_ngrams import hash_ngrams, crc32_combine
from fleetmeter.llm.resampling import ImportanceModel, resample
from tests.llm.corpus import documents, random_text
from tests.support import data_dir, rows

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def checksums(text: str | None, order: int) -> list[int]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return [
        zlib.crc32(b" ".join(words[i : i + order]))
        for i in range(len(words) - order + 1)
    ]


def brute_force(
    records: list[tuple], target: list[str | None], percent: int, min_words: int
) -> Counter:
    def hash_to_buckets(text: str | None) -> list[int]:
        return [
            checksum % 10_000
            for order in (1, 2, 3)
            for checksum in checksums(text, order)
        ]

    raw_counts = Counter(
        bucket for _, text in records for bucket in hash_to_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_to_buckets(text)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[bucket] + 1)
        * raw_total
        / ((raw_counts[bucket] + 1) * target_total)
        for bucket in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    results, eligible = [], []
    for doc_id, text in records:
        id_hash = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in hash_to_buckets(text))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append(
            [doc_id, len(hash_to_buckets(text)), weight, weight + gumbel_noise, None]
        )
        if len(checksums(text, 1)) >= min_words:
            eligible.append(results[-1])
    eligible.sort(
        key=lambda result: (-result[3], -math.inf if result[0] is None else result[0])
    )
    for rank, result in enumerate(eligible[: percent * len(eligible) // 100], 1):
        result[4] = rank
    return Counter(map(tuple, results))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9 \0_-\n{É結", max_size=30), max_size=6))
def test_ngram_hashes_match_crc32_of_joined_words(texts):
    for order, (distinct_hashes, indices) in enumerate(
        hash_ngrams(pa.array(["ahead", *texts])[1:], 4), 1
    ):
        actual = [
            distinct_hashes[indices.values[start:stop]].tolist()
            for start, stop in zip(indices.bounds, indices.bounds[1:])
        ]
        assert actual == [checksums(text, order) for text in texts]


def test_crc32_combine_handles_any_suffix_length():
    suffixes = [b"z" * length for length in (0, 1, 31, 32, 33, 1024, 1_234_567)]
    left = np.full(len(suffixes), zlib.crc32(b"head"), np.uint32)
    right = np.array([*map(zlib.crc32, suffixes)], np.uint32)
    combined = crc32_combine(left, right, np.array([*map(len, suffixes)]))
    assert combined.tolist() == [zlib.crc32(b"head" + suffix) for suffix in suffixes]


@pytest.mark.parametrize("target", [[random_text(1, 300), None, "", "ÄÖ äö A_b"], []])
def test_edge_cases_and_tied_scores_match_brute_force(spark, target):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, random_text(1, 30)),
        *[(4, random_text(1, 40))] * 3,
        (4, "ÄÖ äö a B"),
    ]
    duplicates = [(doc_id, "the same few words") for doc_id in range(10, 400)]
    records = [
        *edge_cases,
        (5, random_text(2, 250_000)),
        (6, f"one {'w' * 70_000} two"),
        *duplicates,
    ]
    corpus_df = documents(spark, records).repartition(5)
    resampled = resample(
        corpus_df,
        ImportanceModel.fit(corpus_df, documents(spark, enumerate(target))),
        share=0.58,
        min_words=3,
    )
    expected = brute_force(records, target, 58, 3)
    assert Counter(rows(resampled.scores, *COLUMNS)) == expected
    assert (
        max(
            Counter(
                score for doc_id, _, _, score, rank in expected if rank and doc_id != 4
            ).values()
        )
        > 1
    )
    assert resampled.documents().columns == corpus_df.columns
    assert rows(resampled.documents(), "doc_id") == rows(
        resampled.scores.filter("rank > 0"), "doc_id"
    )


def test_resample_selects_documents_similar_to_target(spark):
    corpus_df = documents(
        spark,
        [
            (doc_id, random_text(doc_id, 60, "xyz" if doc_id % 10 == 0 else "abc"))
            for doc_id in range(300)
        ],
    )
    model = ImportanceModel.fit(
        corpus_df, documents(spark, [(0, random_text(1000, 20_000, "xyz"))])
    )
    assert rows(resample(corpus_df, model, share=0.1).documents(), "doc_id") == [
        (doc_id,) for doc_id in range(0, 300, 10)
    ]


def test_saved_model_round_trips_and_rejects_overwrites_and_invalid_files(
    spark, tmp_path
):
    corpus_df, target_df, unseen_df = (
        documents(spark, [(seed, random_text(seed, 200, "abc")), (9, None)])
        for seed in range(3)
    )
    model = ImportanceModel.fit(corpus_df, target_df, buckets=50, orders=2)
    path = f"{tmp_path}/model.npz"
    model.save(spark, path)
    assert rows(ImportanceModel.load(spark, path).weigh(unseen_df)) == rows(
        model.weigh(unseen_df)
    )
    with pytest.raises(JobError, match="not replaced"):
        model.save(spark, path)
    (tmp_path / "other").write_text("no archive")
    for name, error_message in (("other", "not a saved model"), ("absent", "no model")):
        with pytest.raises(JobError, match=error_message):
            ImportanceModel.load(spark, f"{tmp_path}/{name}")


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    empty_df = documents(spark, [])
    model = ImportanceModel.fit(empty_df, empty_df)
    resampled = resample(empty_df, model)
    assert resampled.scores.collect() == resampled.documents().collect() == []
    with pytest.raises(JobError):
        resample(empty_df, model, share=5)
    with pytest.raises(JobError):
        ImportanceModel.fit(empty_df, empty_df, buckets=2**40)


def test_query_matches_brute_force_on_sample_data(spark):
    input_dir = data_dir("sf0.01")
    records = rows(queries.load(spark, input_dir, "documents"), "doc_id", "text")
    target = [
        text for (text,) in rows(queries.load(spark, input_dir, "benchmark"), "text")
    ]
    assert Counter(rows(queries.importance_draw(spark, input_dir))) == brute_force(
        records, target, 5, 20
    )
