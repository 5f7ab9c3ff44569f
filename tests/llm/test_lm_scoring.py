import math
from collections import Counter
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetmeter.llm import lattice
from fleetmeter.llm.lattice import PieceModel
from fleetmeter.llm.lm_scoring import LatticeLanguageModel
from fleetmeter.llm.queries import is_in_fold, load
from fleetmeter.llm.tokens import vocabulary_path
from tests.llm.corpus import documents, random_text
from tests.support import data_dir, rows

WEIGHTS = dict.fromkeys((bytes([byte]) for byte in range(256)), 1) | {
    b" a": 90,
    b"a": 50,
    b"ab": 70,
    b"bab": 20,
}
TOY_MODEL = PieceModel.of(
    {piece: math.log(weight) for piece, weight in WEIGHTS.items()}
)


def segmentations(remaining: bytes) -> Iterator[list[bytes]]:
    if not remaining:
        yield []
    for length in range(1, len(remaining) + 1):
        if remaining[:length] in WEIGHTS:
            yield from (
                [remaining[:length], *tail]
                for tail in segmentations(remaining[length:])
            )


def probability(pieces: list[bytes], going_on: float = 1) -> float:
    return math.prod(
        going_on * WEIGHTS[piece] / sum(WEIGHTS.values()) for piece in pieces
    )


def test_forward_backward_matches_enumerating_all_segmentations():
    words = ["a", "ababab", "é", "babbab", "b"]
    counts = [1, 2, 3, 4, 5]
    expected = Counter()
    marginals = [
        sum(map(probability, segmentations(f" {word}".encode()))) for word in words
    ]
    assert TOY_MODEL.word_logs(pa.array(words)) == pytest.approx(np.log(marginals))

    for word, count, marginal in zip(words, counts, marginals):
        for pieces in segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += count * probability(pieces) / marginal
    actual = TOY_MODEL.expected_counts(
        iter([pa.record_batch({"word": words, "count": counts})])
    )
    assert sorted(actual[actual > 0]) == pytest.approx(sorted(expected.values()))


@pytest.mark.parametrize("common_words", [0, 3, 1_000])
def test_edge_case_scores_match_reference_formulas(spark, common_words):
    train_texts = ["ab AB\x0bba", None, "É a\xa0b ab", random_text(0, 300, "ab")]
    records = [
        (None, "ab"),
        (0, None),
        (1, " "),
        *[(2, "Ab é É new")] * 2,
        (3, random_text(1, 20, "ab")),
    ]
    model = LatticeLanguageModel.learn(
        documents(spark, enumerate(train_texts)), TOY_MODEL, passes=0
    )

    def tokenize(text: str | None) -> list[bytes | None]:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    end_prob = (len(train_texts) + 1) / (counts.total() + 2)
    for (doc_id, text), actual in zip(
        records, rows(model.score(documents(spark, records), common_words)), strict=True
    ):
        base_score = sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokenize(text)
        )
        word_probs = [
            sum(
                probability(pieces, 1 - end_prob)
                for pieces in segmentations(b" " + word)
            )
            for word in tokenize(text)[:-1]
        ]
        assert actual[:4] == (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
        )
        assert actual[4:] == pytest.approx(
            (base_score, math.log10(end_prob * math.prod(word_probs)))
        )


def test_scores_long_texts_without_underflow_or_training_data(spark):
    input_df = documents(spark, [(0, "z " * 300_000), (1, "z" * 20_000)])
    model = LatticeLanguageModel.learn(input_df.limit(0), TOY_MODEL)
    piece_log_prob = math.log10(probability([b"z"], going_on=0.5))
    assert rows(
        model.score(input_df), "n_known", "train_tokens", "base_score", "score"
    ) == [
        (0, 0, 0.0, pytest.approx(n_pieces * piece_log_prob + math.log10(0.5)))
        for n_pieces in (600_000, 20_001)
    ]
    assert rows(model.score(input_df.limit(0))) == []


def test_adaptation_improves_held_out_likelihood_and_scores_reversed_text_lower(spark):
    corpus_df = load(spark, data_dir("sf0.001"), "documents")
    vocabulary = PieceModel.from_sentencepiece(vocabulary_path("piece_bpe_32k.model"))
    baseline, adapted = (
        LatticeLanguageModel.learn(
            corpus_df.filter(~is_in_fold(1, 5)), vocabulary, passes
        )
        for passes in (0, 1)
    )
    assert np.logaddexp.reduce(adapted.pieces.log_probabilities) == pytest.approx(
        0, abs=1e-9
    )

    def score_held_out(model: LatticeLanguageModel, text_expr: str = "text") -> float:
        held_out_df = corpus_df.filter(is_in_fold(1, 5)).selectExpr(
            "doc_id", f"{text_expr} AS text"
        )
        return sum(score for (score,) in rows(model.score(held_out_df), "score"))

    assert score_held_out(adapted) > max(
        score_held_out(baseline), score_held_out(adapted, "reverse(text)")
    )


def test_long_word_matches_naive_forward_algorithm_in_few_steps(monkeypatch):
    word = "".join(Random(0).choices("aabbz", k=20_000))
    steps = []
    original_edges = lattice._Lattice._edges
    encoded, forward = f" {word}".encode(), [0.0]
    for end in range(1, len(encoded) + 1):
        starts = (
            start
            for start in range(max(end - 3, 0), end)
            if encoded[start:end] in WEIGHTS
        )
        forward.append(
            np.logaddexp.reduce(
                [forward[i] + math.log(probability([encoded[i:end]])) for i in starts]
            )
        )

    monkeypatch.setattr(
        lattice._Lattice,
        "_edges",
        lambda self, depth: steps.append(depth) or original_edges(self, depth),
    )
    assert TOY_MODEL.word_logs(pa.array([word])) == pytest.approx(
        forward[-1:], rel=1e-10
    )
    assert len(steps) < 30


def test_frequent_long_words_bypass_join_within_size_budget(spark):
    url = f"https://example.test/{'a' * 70}"
    model = LatticeLanguageModel.learn(
        documents(spark, [(0, f"{url} " * 9 + "ab ab rare")]), TOY_MODEL, passes=0
    )
    common_words = [
        sorted(model._common_words(TOY_MODEL, budget)["word"].to_pylist())
        for budget in (2, 3, 4)
    ]
    assert common_words == [[], [url], ["ab", url]]
