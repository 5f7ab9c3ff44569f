from collections import Counter, defaultdict
from random import Random

import pytest

from fleetmeter.llm.packing import (
    Piece,
    Step,
    ContextTiers,
    assemble_sequences,
    attention_cost,
    pack_documents,
)
from fleetmeter.llm.tokens import DocumentEncoder, vocabulary_path
from tests.llm.corpus import documents, random_text, tokenize_texts, unpack_token_ids
from tests.support import rows

VOCABULARY = "byte_bpe_50k.json"
LENGTHS = [int(Random(seed).lognormvariate(6.4, 1)) + 1 for seed in range(3_000)]


@pytest.fixture(scope="module")
def encoder() -> DocumentEncoder:
    return DocumentEncoder.from_file(vocabulary_path(VOCABULARY), end_id=1)


def test_fills_gaps_from_shorter_tiers_before_splitting():
    assert list(ContextTiers((4, 8), ranks=1).plan([6, 2, 3, 3, 8])) == [
        Step(8, ([Piece(8, 4, 0)],)),
        Step(8, ([Piece(6, 0, 0), Piece(2, 1, 0)],)),
        Step(4, ([Piece(3, 3, 0), Piece(1, 2, 0)],)),
        Step(4, ([Piece(2, 2, 1)],)),
    ]


def test_all_tiers_are_used_and_steps_are_full_and_balanced():
    steps = list(ContextTiers().plan(LENGTHS))
    assert {step.window for step in steps} == {256, 512, 1024, 2048}
    assert {len(step.sequences) for step in steps[:-1]} == {8}
    assert (
        sum(
            sum(piece.length for piece in pieces) != step.window
            for step in steps
            for pieces in step.sequences
        )
        <= 1
    )
    costs = [list(map(attention_cost, step.sequences)) for step in steps]
    assert sum(max(step_costs) * len(step_costs) for step_costs in costs) < 1.02 * sum(
        map(sum, costs)
    )


def test_gap_tolerance_avoids_unnecessary_splits():
    pieces = [
        piece
        for step in ContextTiers(tolerated_gap=2048).plan(LENGTHS)
        for sequence in step.sequences
        for piece in sequence
    ]
    assert len(pieces) == sum(-(-length // 2048) for length in LENGTHS)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, encoder):
    records = [
        (i, random_text(i, length // 8)) for i, length in enumerate(LENGTHS[:200])
    ]
    records += [
        (200, None),
        (201, ""),
        (202, random_text(0, 60_000)),
        (None, "no id"),
        *[(203, "said again")] * 2_000,
    ]
    pieces_df = pack_documents(
        documents(spark, records), encoder, pool_bytes=2**14
    ).checkpoint()

    tokens_by_row = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for doc_id, copy, start, length, doc_tokens, ids in rows(
        pieces_df, "doc_id", "copy", "start", "length", "doc_tokens", "ids"
    ):
        assert (start, length) == (
            len(tokens_by_row[doc_id, copy, doc_tokens]),
            len(unpack_token_ids(ids)),
        )
        tokens_by_row[doc_id, copy, doc_tokens] += unpack_token_ids(ids)
    expected = zip(
        records, tokenize_texts(VOCABULARY, (text for _, text in records), 1)
    )
    actual = Counter(
        (doc_id, doc_tokens, tuple(ids))
        for (doc_id, _, doc_tokens), ids in tokens_by_row.items()
    )
    assert actual == Counter(
        (doc_id, len(ids), tuple(ids)) for (doc_id, _), ids in expected
    )

    for sequence_id, offset, ids in rows(pieces_df, "sequence_id", "offset", "ids"):
        assert offset == len(tokens_by_sequence[sequence_id])
        tokens_by_sequence[sequence_id] += unpack_token_ids(ids)
    for sequence_id, window, lengths, ids in rows(
        assemble_sequences(pieces_df, 9), "sequence_id", "window", "lengths", "ids"
    ):
        assert (
            unpack_token_ids(ids)
            == tokens_by_sequence[sequence_id] + [9] * (window - sum(lengths))
            and sum(lengths) <= window
        )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(spark, encoder):
    input_df = documents(spark, [(i, random_text(i % 7, 100)) for i in range(100)])
    assert rows(pack_documents(input_df, encoder)) == rows(
        pack_documents(input_df.repartition(7), encoder)
    )
    assert rows(pack_documents(input_df.limit(0), encoder)) == []


def test_oversized_pool_packing_is_independent_of_row_order(spark, encoder):
    records = [(i, random_text(i, 30_000 if i % 20 == 7 else 60)) for i in range(40)]
    records += [(i % 300, random_text(i, 60)) for i in range(40, 600)]
    input_dfs = (documents(spark, records), documents(spark, records[::-1]))
    forward_df, reversed_df = (
        pack_documents(input_df, encoder, pool_bytes=2**14) for input_df in input_dfs
    )
    assert rows(forward_df) == rows(reversed_df)


@pytest.mark.parametrize(("hot_id", "versions"), [(7, 1), (7, 3_000), (None, 1)])
def test_hot_key_rows_are_distributed_across_pools(spark, encoder, hot_id, versions):
    records = [(i, random_text(i, 30)) for i in range(10, 3_010)]
    input_df = documents(
        spark, records + [(hot_id, random_text(i % versions, 30)) for i in range(3_000)]
    )
    pieces = pack_documents(input_df, encoder, pool_bytes=2**15).toArrow()
    assert rows(pieces) == rows(
        pack_documents(input_df.repartition(5), encoder, pool_bytes=2**15)
    )
    first_pieces = [
        fields
        for start, *fields in rows(pieces, "start", "doc_id", "copy", "sequence_id")
        if start == 0
    ]
    assert (
        len(first_pieces)
        == len({(doc_id, copy) for doc_id, copy, _ in first_pieces})
        == 6_000
    )
    assert (
        max(Counter(sequence_id >> 32 for *_, sequence_id in first_pieces).values())
        < 750
    )


@pytest.mark.parametrize("seed", range(10))
def test_plan_matches_brute_force(seed):
    rng = Random(seed)
    lengths = [int(rng.lognormvariate(2.5, 1)) + 1 for _ in range(200)]
    remaining = [
        Piece(min(32, size - start), row, start)
        for row, size in enumerate(lengths)
        for start in range(0, size, 32)
    ]
    expected = []
    for window, next_window in ((32, 16), (16, 8), (8, 0)):
        sequences = []
        while any(piece.length > next_window for piece in remaining) or (
            remaining and len(sequences) % 3
        ):
            sequences.append([])
            while remaining and (
                gap := window - sum(piece.length for piece in sequences[-1])
            ):
                piece = max(
                    (piece for piece in remaining if piece.length <= gap),
                    default=min(remaining),
                )
                remaining.remove(piece)
                sequences[-1].append(piece._replace(length=min(piece.length, gap)))
                remaining += [
                    Piece(piece.length - gap, piece.row, piece.start + gap)
                ] * (piece.length > gap)
        sequences.sort(key=lambda pieces: -sum(piece.length**2 for piece in pieces))
        expected += [
            Step(window, tuple(sequences[i : i + 3]))
            for i in range(0, len(sequences), 3)
        ]
    assert list(ContextTiers((8, 16, 32), ranks=3).plan(lengths)) == expected
