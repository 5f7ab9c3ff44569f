from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm.grammar import Grammar, _sort_with_indices
from fleetmeter.llm.token_store import TokenStore
from fleetmeter.llm.tokens import DocumentEncoder, vocabulary_path
from tests.llm.corpus import documents, random_text, tokenize_texts, unpack_token_ids
from tests.support import rows

VOCABULARY = "word_bpe_49k.json"
TOKEN_RUNS = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 2**32 - 1]), min_size=1), st.integers(1, 90)
    ),
    min_size=1,
)


def stored(token_ids) -> Grammar:
    return Grammar.from_bytes(Grammar.of(np.array(token_ids, np.uint32)).to_bytes())


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TOKEN_RUNS, st.data())
def test_any_span_expands_to_original_token_ids(runs, data):
    token_ids = [token for phrase, repeats in runs for token in phrase * repeats]
    start, stop = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert stored(token_ids).expand(0, len(token_ids)).tolist() == token_ids
    assert stored(token_ids).expand(start, stop).tolist() == token_ids[start:stop]


def test_rule_is_created_for_more_frequent_overlapping_pair():
    grammar = stored(
        [
            token
            for filler in range(10, 30)
            for token in (1, 2, 3 if filler < 20 else filler, filler)
        ]
    )
    assert grammar.terminals[grammar.rules[0]].tolist() == [
        1,
        2,
    ] and grammar.lengths.tolist() == [2, 3]


@pytest.mark.parametrize(
    ("passage", "repeats"), [(1, 100_000), (1_000, 100), (70_000, 6)]
)
def test_repeated_sequences_compress_to_few_symbols(passage, repeats):
    token_ids = np.tile(np.random.default_rng(0).permutation(passage), repeats)
    grammar = stored(token_ids)
    assert (
        len(grammar.sequence) < 100
        and grammar.expand(77_777, 88_888).tolist() == token_ids[77_777:88_888].tolist()
    )


@pytest.mark.parametrize("greatest", [9, 2**62])
def test_sort_with_indices_works_with_and_without_bit_packing(greatest):
    values, indices = _sort_with_indices(np.array([greatest, 0, 5]))
    assert (values.tolist(), indices.tolist()) == ([0, 5, greatest], [1, 2, 0])


def test_edge_cases_round_trip_in_order_across_shards(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [
        (None, "no id"),
        (-3, None),
        (-2, " \n"),
        *[(-1, "Said again")] * 2,
        (0, random_text(0, 100_000)),
    ]
    records += [(doc_id, random_text(doc_id % 9, doc_id)) for doc_id in range(1, 300)]
    encoder = DocumentEncoder.from_file(vocabulary_path(VOCABULARY), end_id=2)
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, reversed(records)), encoder, shard_bytes=5_000)

    tokenized_docs = tokenize_texts(VOCABULARY, (text for _, text in records), 2)
    offsets = accumulate(map(len, tokenized_docs), initial=0)
    actual = [
        (doc_id, start, count, unpack_token_ids(packed))
        for doc_id, start, count, packed in rows(store.documents())
    ]
    assert actual == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(records, offsets, tokenized_docs)
    ]

    stream = [token for ids in tokenized_docs for token in ids]
    for start, stop in ((5, 6), (9, 9), (len(stream) - 20_000, len(stream) + 5)):
        assert [
            token
            for _, packed in rows(store.span(start, stop))
            for token in unpack_token_ids(packed)
        ] == stream[start:stop]

    empty_store = TokenStore(spark, str(tmp_path / "empty"))
    empty_store.write(documents(spark, []), encoder)
    assert rows(empty_store.documents()) == []
