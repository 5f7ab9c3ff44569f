"""Tests for utilities shared by multiple operators."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from fleetmeter.errors import JobError
from fleetmeter.llm import sparse_join, tokens
from fleetmeter.llm.components import connected_components, find_local_roots
from fleetmeter.llm.tasks import iter_chunks
from fleetmeter.llm.tokens import DocumentEncoder, vocabulary_path
from tests.llm.corpus import brute_force_components, random_text, tokenize_texts
from tests.support import frame, rows

WHITESPACE_CHARS = " \n\n\t\r\x0b\x00\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    "  ",
    "\N{COMBINING ACUTE ACCENT}",
    "a",
    "Bé",
    "ΟΔΟΣ",
    "中",
    "😀",
    "'s",
    "12",
    ".",
    ", ",
    "<|endoftext|>",
]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    encoder = DocumentEncoder.from_file(vocabulary_path(vocabulary), end_id=7)
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(
            pa.array(["skipped", *texts], pa.string())[1:]
        )
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_unicode_words(vocabulary):
    text = random_text(0, 30_000, "".join(filter(str.isalpha, map(chr, range(0x600)))))
    token_ids, _ = DocumentEncoder.from_file(
        vocabulary_path(vocabulary), end_id=7
    ).encode(pa.array([text]))
    assert [token_ids.tolist()] == tokenize_texts(vocabulary, [text], 7)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    encoder = DocumentEncoder.from_file(vocabulary_path("byte_bpe_50k.json"), 1)
    texts = [random_text(n % 3, 200) for n in range(6)]
    assert [
        encoder.encode(pa.array([text])).values.tolist() for text in texts
    ] == tokenize_texts("byte_bpe_50k.json", texts, 1)


def test_rejects_tokenizer_with_context_dependent_word_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(JobError, match="independently"):
        DocumentEncoder.from_file(str(tmp_path / "prefixed.json"), 1)


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_chunking_is_independent_of_batch_size(batch_rows):
    table = pa.table({"text": ["a" * 9, "b", "c" * 50, None, "", "", "", "", "d"]})
    chunks = iter_chunks(iter(table.to_batches(batch_rows)), "text", size=10, rows=5)
    assert [len(chunk) for chunk in chunks] == [2, 1, 5, 1]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((299, node) for node in range(200, 299))]
    edges += [rng.sample(range(300, 500), 2) for _ in range(120)]
    adjacency = np.zeros((500, 500), bool)
    adjacency[*np.transpose(edges)] = True
    expected = [
        root
        for _, _, root, _ in brute_force_components(
            list(range(500)), adjacency | adjacency.T
        )
    ]

    assert find_local_roots(500, *np.transpose(edges)).tolist() == expected
    result_df = connected_components(
        frame(spark, "high long, low long", [(max(edge), min(edge)) for edge in edges])
    )
    assert rows(result_df) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]


@pytest.mark.parametrize("words", [1, sparse_join.BITMAP_WORDS])
def test_sparse_left_join_is_correct_even_with_saturated_bitmap(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sparse_join, "BITMAP_WORDS", words)
    right_df = spark.range(0, 2_000, 2).withColumn("note", -col("id"))
    joined_df = sparse_join.sparse_left_join(
        spark.range(2_000).union(spark.range(1)), right_df, "id"
    )
    assert rows(joined_df) == [(key, None if key % 2 else -key) for key in range(2_000)]


@pytest.mark.parametrize("words", [16, sparse_join.BITMAP_WORDS])
def test_filter_possible_matches_returns_exactly_the_flagged_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sparse_join, "BITMAP_WORDS", words)
    input_df = spark.range(2_000).selectExpr("nullif(id DIV 2, 0) AS id")
    keys_df = input_df.filter("id IS NULL OR id % 5 = 0")
    candidates = rows(sparse_join.filter_possible_matches(input_df, keys_df, col("id")))
    assert candidates == rows(
        sparse_join.flag_possible_matches(input_df, keys_df, col("id"), "flag").filter(
            "flag"
        ),
        "id",
    )
    assert set(rows(keys_df)) <= set(candidates) and len(candidates) < 1_000
