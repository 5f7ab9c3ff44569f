import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetmeter.errors import JobError
from fleetmeter.llm import language_id
from fleetmeter.llm.language_id import HypervectorSpace, LanguageProfiles
from fleetmeter.llm.queries import language_predictions, load
from tests.llm.corpus import documents, random_text
from tests.support import data_dir, rows

LATIN, GREEK = "aeinrst", "αεινρστ"


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    texts = {"la": random_text(0, 3_000, LATIN), "gr": random_text(1, 3_000, GREEK)}
    texts |= {None: random_text(2, 3_000, "xyz"), "digits": "123", "none": None}
    return LanguageProfiles.learn(
        documents(spark, [(0, text, lang) for lang, text in texts.items()])
    )


@pytest.mark.parametrize("window", [4, 1_000])
def test_profile_is_sum_of_products_of_rotated_letter_vectors(monkeypatch, window):
    def encode_letter(character: str, position: int) -> np.ndarray:
        digest = hashlib.shake_128(
            f"0 {ord(character) if character != ' ' else 0}".encode()
        ).digest(32)
        return np.roll(
            1 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(int),
            8 * position,
        )

    def build_profile(*ngrams: str) -> list[int]:
        return sum(
            np.prod([encode_letter(c, i) for i, c in enumerate(ngram)], axis=0)
            for ngram in ngrams
        ).tolist()

    monkeypatch.setattr(language_id, "_CHARACTERS", window)
    actual = HypervectorSpace(256).profiles(pa.array(["Été, 1 a a", None, "ab"]))
    assert actual.tolist() == [
        build_profile(" ét", "été", "té ", " a ", " a "),
        [0] * 256,
        build_profile(" ab", "ab "),
    ]


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    predictions_df = language_predictions(spark, input_dir).join(
        load(spark, input_dir, "documents"), "doc_id"
    )
    held_out = rows(predictions_df.filter("held_out"), "lang_pred", "lang", "score")
    assert len(held_out) > 200 and all(0 <= score <= 1 for *_, score in held_out)
    assert sum(predicted == label for predicted, label, _ in held_out) > 0.97 * len(
        held_out
    )


def test_two_word_prefix_accuracy(spark):
    corpus_df = load(spark, data_dir("sf0.01"), "documents")
    prefixes_df = corpus_df.filter("doc_id % 2 = 1").selectExpr(
        "lang AS doc_id", "substring_index(text, ' ', 2) AS text"
    )
    predictions = rows(
        LanguageProfiles.learn(corpus_df.filter("doc_id % 2 = 0")).identify(prefixes_df)
    )
    assert sum(label == predicted for label, predicted, *_ in predictions) > 0.95 * len(
        predictions
    )


def test_handles_edge_case_rows(spark, profiles):
    mostly_greek = f"{random_text(3, 50_000, LATIN)} {random_text(4, 250_000, GREEK)}"
    records = [
        (0, None),
        (1, ""),
        (2, "12 \N{COMBINING TILDE} 😀", "la"),
        (3, mostly_greek, "la"),
        (4, "中文"),
    ]
    records.append((5, f"{random_text(6, 500, LATIN)} {random_text(7, 500, GREEK)}"))
    input_df = documents(
        spark, [*records, *[(None, random_text(5, 40, LATIN).upper(), "gr")] * 2]
    )
    predictions = rows(profiles.identify(input_df))
    assert profiles.languages == ("gr", "la")
    assert [row[1] for row in predictions[:6]] == [
        "la",
        "la",
        "und",
        "und",
        "und",
        "gr",
    ]
    assert [row[2] for row in predictions[2:5]] == [0, 0, 0] and predictions[6][
        1
    ] in profiles.languages

    identified_df = profiles.keep_identified(input_df)
    assert identified_df.dtypes == input_df.dtypes and rows(
        identified_df, "doc_id", "score"
    ) == [(doc_id, "score") for doc_id in (None, None, 3)]
    assert rows(profiles.identify(input_df.limit(0))) == []


def test_tie_resolves_to_first_language_in_sort_order(spark):
    input_df = documents(spark, [(0, "the same text", lang) for lang in ("y", "x")])
    assert rows(LanguageProfiles.learn(input_df).identify(input_df), "lang_pred") == [
        ("x",),
        ("x",),
    ]


def test_returns_undetermined_without_labels_and_rejects_too_many_labels(spark):
    input_df = documents(spark, [(0, "word")])
    assert rows(LanguageProfiles.learn(input_df).identify(input_df)) == [
        (0, "und", 0.0, 0.0)
    ]
    with pytest.raises(JobError, match="more than 1 "):
        LanguageProfiles.learn(
            documents(spark, [(0, "a", "x"), (1, "b", "y")]), max_languages=1
        )


def test_prototypes_and_scores_match_brute_force(spark):
    def count_trigrams(*texts: str) -> Counter:
        return Counter(
            f" {word} "[i : i + 3]
            for text in texts
            for word in text.split()
            for i in range(len(word))
        )

    def build_unit_vector(weights: dict[str, int]) -> np.ndarray:
        def encode_letter(character: str, position: int) -> np.ndarray:
            digest = hashlib.shake_128(
                f"0 {ord(character) if character != ' ' else 0}".encode()
            ).digest(32)
            return np.roll(
                1 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(int),
                8 * position,
            )

        total = sum(
            weight * np.prod(list(map(encode_letter, ngram, range(3))), axis=0)
            for ngram, weight in weights.items()
        )
        return total / np.linalg.norm(total)

    records = [
        (i, random_text(i, 40, ("aeinr", "einrs", "nrst")[i % 3]), "xyz"[i % 3])
        for i in range(12)
    ]
    counts_by_lang = {
        lang: count_trigrams(*(text for _, text, label in records if label == lang))
        for lang in "xyz"
    }
    prototypes = {
        lang: build_unit_vector({ngram: round(n**0.5) for ngram, n in counts.items()})
        for lang, counts in counts_by_lang.items()
    }
    doc_vectors = [build_unit_vector(count_trigrams(text)) for _, text, _ in records]
    expected = [
        max((vector @ prototype, lang) for lang, prototype in prototypes.items())
        for vector in doc_vectors
    ]
    input_df = documents(spark, records)
    predictions = rows(
        LanguageProfiles.learn(input_df, HypervectorSpace(256)).identify(input_df)
    )
    assert [
        (pytest.approx(score), lang) for _, lang, score, _ in predictions
    ] == expected


def test_in_memory_and_file_backed_models_agree_on_over_1000_labels(spark):
    input_df = documents(
        spark, [(i, random_text(i, 12), f"{i}") for i in range(1_001)] + [(1_001, None)]
    )
    in_memory, file_backed = (
        LanguageProfiles.learn(input_df, HypervectorSpace(256), model_bytes=size)
        for size in (2**26, 2**10)
    )
    assert (
        len(in_memory.languages) == 1_001
        and file_backed.files
        and not file_backed.languages
    )
    for model in (in_memory, file_backed):
        predictions = rows(model.identify(input_df), "doc_id", "lang_pred", "score")
        assert predictions == [
            *((i, f"{i}", pytest.approx(1, abs=0.1)) for i in range(1_001)),
            (1_001, "und", 0),
        ]
