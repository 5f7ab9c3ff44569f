from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetmeter.llm import crowds, linking
from fleetmeter.llm.ngram_join import (
    LshBanding,
    drop_near_duplicates,
    jaccard_join,
    ngram_sets,
)
from fleetmeter.llm.queries import load, ngram_jaccard_classes
from fleetmeter.workspace import working_table
from tests.llm.corpus import (
    documents,
    brute_force_components,
    random_text,
    spy_on_stored_row_counts,
)
from tests.support import data_dir, physical_plan, rows


def brute_force(records: list[tuple]) -> list[tuple]:
    word_lists = [(text or "").lower().encode().split() for _, text in records]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]

    def is_similar(left: set, right: set) -> bool:
        overlap = (
            len(left & right)
            if min(len(left), len(right)) >= 0.8 * max(len(left), len(right))
            else 0
        )
        return overlap > 0 and 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    return brute_force_components(
        [doc_id for doc_id, _ in records],
        np.array(
            [
                [is_similar(left, right) for right in shingle_sets]
                for left in shingle_sets
            ]
        ),
    )


@pytest.mark.parametrize("block_rows", [16, 512])
def test_dense_cluster_duplicates_chain_and_shared_passage_match_brute_force(
    spark, block_rows
):
    rng = Random(1)
    base_words = random_text(0, 120).split()
    chain_words = random_text(1, 400).split()
    cluster = [
        " ".join(f"x{n}" if rng.random() < 0.01 else word for word in base_words)
        for n in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    shared_passage_texts = [
        f"{random_text(2, 60)} {random_text(100 + n, rng.randint(3, 40))}"
        for n in range(100)
    ]
    texts = cluster + chain + shared_passage_texts + [cluster[0].upper()] * 150
    records = list(zip(rng.sample(range(10**6), len(texts)), texts))
    input_df = documents(spark, records)
    expected = brute_force(records)
    assert rows(jaccard_join(input_df, block_rows=block_rows).drop("rows")) == expected
    no_link_counts_df = jaccard_join(input_df, block_rows=block_rows, count_links=False)
    assert rows(no_link_counts_df.drop("rows")) == [
        (doc_id, *assignment) for doc_id, _, *assignment in expected
    ]


def test_outlier_joins_cluster_via_single_link_in_distant_block(spark):
    base_text = random_text(0, 104)
    cluster = [f"{base_text} {random_text(n, 10)}" for n in range(1, 101)]
    outliers = [
        f"{text} {random_text(1000 + n, 25)}" for n, text in enumerate(cluster[:20])
    ]
    records = list(
        enumerate(
            [
                *outliers,
                *cluster,
                *(f"{base_text} {random_text(2000 + n, 40)}" for n in range(10)),
            ]
        )
    )
    expected = brute_force(records)
    assert {row[1] for row in expected[:20]} == {1} and {
        row[1] for row in expected[120:]
    } == {0}
    classes_df = jaccard_join(
        documents(spark, records), block_rows=8, count_links=False
    )
    assert rows(classes_df, "doc_id", "class_id") == [
        (doc_id, class_id) for doc_id, _, class_id, _ in expected
    ]


def test_deduplicating_dense_cluster_has_bounded_shuffle_volume(spark, monkeypatch):
    assignment_counts = spy_on_stored_row_counts(monkeypatch, linking, "seats")
    base_text = random_text(0, 100)
    cluster_df = documents(spark, [(i, f"{base_text} {i}") for i in range(2_000)])
    assert rows(drop_near_duplicates(cluster_df, block_rows=20), "doc_id") == [(0,)]
    assert sum(assignment_counts) <= 4 * 2_000


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    assignment_counts = spy_on_stored_row_counts(monkeypatch, linking, "seats")
    template = random_text(-1, 60)
    for count in (1_000, 4_000):
        records = [(i, f"{template} {random_text(i + 2, 40)}") for i in range(count)]
        near_duplicates = [
            (count + doc_id, f"{text} more") for doc_id, text in records[: count // 10]
        ]
        linked_df = jaccard_join(
            documents(spark, records + near_duplicates), block_rows=16
        ).filter("n_links > 0")
        assert rows(linked_df, "class_id", "n_links") == [
            (i // 2, 1) for i in range(count // 5)
        ]
    assert (
        assignment_counts[1] <= 5 * assignment_counts[0]
        and assignment_counts[1] <= 2 * 4_000
    )


def test_bitmap_semi_join_drops_common_ngrams_of_dense_cluster(spark, monkeypatch):
    plans, template = {}, random_text(-1, 200)

    def capture_plan(df, purpose):
        plans[purpose] = physical_plan(df)
        return working_table(df, purpose)

    monkeypatch.setattr(crowds, "working_table", capture_plan)
    records = [(i, f"{template} pair{i // 2} own{i}") for i in range(40)]
    linked_df = jaccard_join(documents(spark, records), block_rows=16)
    assert rows(linked_df, "class_id", "n_links") == [(0, 39)] * 40
    join_lines = [
        line for line in plans["prefixes"].splitlines() if "Join [_word" in line
    ]
    assert join_lines and all("LeftSemi" in line for line in join_lines)


def test_sample_corpus_matches_brute_force(spark):
    records = rows(load(spark, data_dir("sf0.01"), "documents"), "doc_id", "text")
    assert rows(ngram_jaccard_classes(spark, data_dir("sf0.01"))) == brute_force(
        records
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(3, 100_000)
    nine_words = random_text(4, 9)
    texts = [
        None,
        "",
        " \n",
        "one two",
        "One\ttwo",
        "one two three",
        nine_words,
        nine_words.rpartition(" ")[0],
        long_text,
        f"{long_text} end",
    ]
    texts.append(f"{long_text} {random_text(5, 50_000)}")
    input_df = documents(
        spark, [*enumerate(texts), (3, "one two"), (None, nine_words), (None, "other")]
    )
    class_by_id = {3: 3, 4: 3, 6: 6, 7: 6, 8: 8, 9: 8}
    expected = [
        (doc_id, int(doc_id in class_by_id), class_by_id.get(doc_id, doc_id))
        for doc_id in [None, *range(11)]
    ]
    assert rows(jaccard_join(input_df), "doc_id", "n_links", "class_id") == expected

    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, None, 0, 1, 2, 3, 5, 6, 8, 10)
    ]
    assert rows(drop_near_duplicates(input_df.limit(0))) == []


def test_lsh_banding_reaches_target_recall_at_threshold():
    banding = LshBanding.for_recall(0.8, 0.9, 64)
    assert (
        banding.bands * banding.rows <= 64
        and LshBanding(banding.bands - 1, banding.rows).recall(0.8) < 0.9
    )
    texts = [random_text(seed, 54) for seed in range(3_000)]
    full_ngrams, truncated_ngrams = (
        ngram_sets(pa.array(batch), 5)
        for batch in (texts, [text.rsplit(" ", 10)[0] for text in texts])
    )
    observed_recall = (
        (
            banding.band_hashes(full_ngrams, 0)
            == banding.band_hashes(truncated_ngrams, 0)
        )
        .any(axis=1)
        .mean()
    )
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.02)
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.999, 8)


def test_id_with_multiple_texts_keeps_compared_text(spark):
    texts = [random_text(seed, 30) for seed in range(40)]
    records = [(i // 2, text) for i, text in enumerate(texts)] + [
        (i, " ") for i in range(20)
    ]
    records += list(enumerate(texts, 100))
    for ordered_records in (records, records[::-1]):
        assert rows(
            drop_near_duplicates(documents(spark, ordered_records)), "text"
        ) == sorted((text,) for text in texts)
