"""Test suffix sorting and substring deduplication against brute force. All texts are synthetic."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm import queries, substring_dedup
from fleetmeter.llm.anchors import split_into_excerpts
from fleetmeter.llm.arrays import raw_bytes
from fleetmeter.llm.substring_dedup import (
    decode_remaining_texts,
    remove_duplicate_substrings,
)
from fleetmeter.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from fleetmeter.workspace import working_table
from tests.llm.corpus import documents, random_text, spy_on_stored_row_counts
from tests.support import data_dir, rows

# A small alphabet and many repetitions produce common prefixes far longer than the difference cover's period.
REPETITIVE_BYTES = st.lists(
    st.tuples(st.lists(st.sampled_from(b"\0a\xff"), max_size=7), st.integers(1, 90)),
    max_size=6,
).map(lambda parts: b"".join(bytes(pattern) * repeats for pattern, repeats in parts))


def suffix_array(text: bytes, max_bucket_size: int) -> list[int]:
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), max_bucket_size).buckets(
            np.arange(len(text))
        )
    )
    assert max(map(len, buckets)) <= max_bucket_size
    return np.concatenate(buckets).tolist()


def brute_force(records: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in records]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(records, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (
                doc_id,
                len(text),
                tuple((span[0], len(span)) for span in spans),
                remaining,
            )
        )
    return results


def assert_equals_brute_force(
    spark, records: list[tuple], window: int, **options: int
) -> None:
    result = remove_duplicate_substrings(
        documents(spark, records).repartition(3), window, **options
    ).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, removed)), bytes(remaining))
        for doc_id, size, removed, remaining in result
    ]
    assert Counter(actual) == Counter(brute_force(records, window))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_BYTES | st.binary(max_size=300))
def test_concatenated_buckets_equal_suffix_array(text):
    assert suffix_array(text, 40) == sorted(range(len(text)), key=lambda i: text[i:])


def test_sample_ranks_break_ties_on_long_common_prefixes(monkeypatch):
    text = b"".join(
        random_text(1, 60).encode() + bytes([last_byte]) for last_byte in b"dacb"
    )
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array(text, 100) == expected
    monkeypatch.setattr(
        SuffixSorter, "_rank_sample", lambda sorter: np.arange(len(text) + COVER_PERIOD)
    )
    assert suffix_array(text, 100) != expected


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, max_size=4), st.integers(1, 30), st.integers(0, 30))
def test_duplicate_windows_have_same_anchor_and_different_excerpts(
    texts, anchor_bytes, extra_bytes
):
    window = anchor_bytes + extra_bytes
    anchors = {}
    covered = []
    excerpts = split_into_excerpts(
        raw_bytes(pa.array(texts, pa.binary())), window, anchor_bytes
    )
    for row, start, count, anchor in zip(*excerpts):
        windows = {texts[row][i : i + window] for i in range(start, start + count)}
        assert len(windows) == count
        assert all(anchors.setdefault(content, anchor) == anchor for content in windows)
        covered += [(row, i) for i in range(start, start + count)]
    assert covered == [
        (row, i)
        for row, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    ]


def test_edge_cases_match_brute_force(spark):
    passage = random_text(1, 200)[:400]
    duplicate_text = random_text(2, 150)
    long_text = random_text(3, 40_000)
    records = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, f"<{passage}>"),
        (6, f"[{passage}]{random_text(4, 50)}({passage})"),
        (7, f"#{passage[:399]}#"),
        (8, passage[:200]),
        (9, passage[200:]),
        (10, "x" * 400),
        (11, "y" * 401),
        (12, "\0ab" * 3000),
        *[(13, duplicate_text)] * 2,
        (13, random_text(5, 150)),
        (None, f"é{random_text(6, 120)}ü"),
        (None, f"©{random_text(6, 120)}ö"),
        (14, long_text),
        (15, long_text[32_500:33_100] + "|" + long_text[-450:]),
    ]
    assert_equals_brute_force(spark, records, 400)


@pytest.mark.parametrize(
    ("window", "letters"),
    [(1, "abcdefghijklmnopqrstuvwxyz"), (14, "ab"), (90, "a" * 40 + "b")],
)
def test_random_texts_with_incidental_duplicates_match_brute_force(
    spark, window, letters
):
    rng = Random(window)
    records = [
        (doc_id, "".join(rng.choices(letters, k=rng.randrange(400))) + chr(doc_id))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(spark, records, window, anchor_bytes=5, shard_bytes=3000)


def test_skewed_passage_is_split_with_longer_anchors(spark, monkeypatch):
    excerpt_counts = spy_on_stored_row_counts(monkeypatch, substring_dedup, "excerpts")
    shared = (random_text(0, 100), random_text(0, 30), "")
    records = [
        (
            doc_id,
            random_text(doc_id + 1, 90)
            + shared[doc_id % 3]
            + random_text(doc_id + 1000, 90),
        )
        for doc_id in range(600)
    ]
    assert_equals_brute_force(spark, records, 400, shard_bytes=4000)
    assert len(excerpt_counts) == 3


def test_decode_remaining_texts_drops_partial_utf8_characters(spark):
    # In UTF-8, é and © share their last byte and ж and з share their first, so the duplicate span splits all four.
    passage = "the shared passage"
    other_passage = "another repeated one"
    texts = [
        f"aé{passage}жb{other_passage}ü",
        f"c©{passage}зd",
        other_passage,
        "größe",
        None,
        "",
    ]
    deduplicated_df = working_table(
        remove_duplicate_substrings(
            documents(spark, enumerate(texts)), window_bytes=12
        ),
        "cleaned",
    )
    assert bytes(deduplicated_df.filter("doc_id = 0").first().kept).decode() == "aöbü"
    assert rows(decode_remaining_texts(deduplicated_df)) == list(
        enumerate(["abü", "cd", "", "größe", "", ""])
    )
    assert rows(decode_remaining_texts(deduplicated_df.limit(0))) == []


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark):
    input_dir = data_dir("sf0.001")
    records = rows(queries.load(spark, input_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force(records, 400)
    ]
    assert rows(queries.repeated_passages(spark, input_dir)) == expected
    assert any(0 < removed < size for _, size, removed, _, _ in expected)
