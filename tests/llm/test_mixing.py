from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetmeter.llm.mixing import assign_cyclic_weights, mix_sources
from fleetmeter.llm.queries import load, build_standard_mixture
from tests.llm.corpus import documents, random_text
from tests.support import data_dir, frame, rows

WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    input_df = documents(
        spark,
        [(0, "", None, source) for source in ("a", None, "😀", "Z", "ａ", "", "a")],
    )
    assert dict(rows(assign_cyclic_weights(input_df, (1, 2, 3)))) == {
        "": 1,
        "Z": 2,
        "a": 3,
        "ａ": 1,
        "😀": 2,
        None: 3,
    }


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # Of the 2,000-word budget, c and then b are capped at three times their size; a and the null source split the other 980.
    counts = {"a": 136, "b": 29, "c": 5, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    input_df = documents(
        spark,
        [(i, random_text(i, 10), None, source) for i, source in enumerate(sources)],
    )
    decisions_df = build_standard_mixture(input_df).decisions()
    totals_df = decisions_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert rows(totals_df) == [
        (None, 300, 490.0, 490, 1, 2),
        ("a", 1360, 490.0, 490, 0, 1),
        ("b", 290, 870.0, 870, 3, 3),
        ("c", 50, 150.0, 150, 3, 3),
    ]

    repartitioned_mixture = build_standard_mixture(input_df.repartition(5))
    assert rows(repartitioned_mixture.decisions()) == rows(decisions_df)
    assert repartitioned_mixture.documents().dtypes == input_df.dtypes
    assert Counter(
        doc_id for (doc_id,) in rows(repartitioned_mixture.documents(), "doc_id")
    ) == +Counter(dict(rows(decisions_df, "doc_id", "copies")))


def test_sampling_matches_naive_key_sort_and_meets_every_target(spark):
    input_df = load(spark, data_dir("sf0.001"), "documents")
    mixture = build_standard_mixture(input_df)
    sampling_keys = dict(rows(mixture.keyed, "doc_id", "key"))
    decisions = rows(mixture.decisions())
    for source, source_size, target in {(row[5], row[2], row[3]) for row in decisions}:
        source_rows = sorted(
            (row for row in decisions if row[5] == source),
            key=lambda row: sampling_keys[row[0]],
        )
        epochs, remainder = divmod(target, source_size)
        for _, size, _, _, sampled_size, *_ in source_rows:
            assert sampled_size == pytest.approx(
                epochs * size + min(size, remainder), abs=0.5
            )
            remainder = max(remainder - size, 0)
        assert sum(row[4] for row in source_rows) == pytest.approx(target, abs=0.5)

    texts = dict(rows(input_df, "doc_id", "text"))
    word_counts = Counter()
    for doc_id, text in rows(mixture.documents(), "doc_id", "text"):
        assert texts[doc_id].startswith(text)
        word_counts[doc_id] += len(text.encode().split())
    assert +word_counts == +Counter({row[0]: row[4] for row in decisions})


def test_long_document_is_truncated_or_rounded_to_whole_copies(spark):
    input_df = documents(spark, [(0, " word" * 200_000, None, "web")])
    weights_df = frame(spark, WEIGHTS_SCHEMA, [("web", 1.0)])
    for whole, expected in ((False, [120_000, 200_000]), (True, [200_000] * 2)):
        mixed_df = mix_sources(
            input_df, weights_df, budget_share=1.6, whole=whole
        ).documents()
        assert [text.count("word") for (text,) in rows(mixed_df, "text")] == expected


def test_sampling_is_weighted_by_quality(spark):
    input_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    mixture = mix_sources(
        input_df,
        frame(spark, WEIGHTS_SCHEMA, [("web", 1.0)]),
        0.01,
        quality=expr("1 + 3 * (doc_id % 2)"),
    )
    (_, n_low_quality), (_, n_high_quality) = rows(
        mixture.documents().groupBy(col("doc_id") % 2).count()
    )
    assert (
        n_low_quality + n_high_quality == 400
        and n_high_quality / 400 == pytest.approx(0.8, abs=0.06)
    )


def test_handles_edge_case_rows(spark):
    records = [
        (0, None, None, "empty"),
        (1, " \t", None, "empty"),
        (2, "a\xa0b\x0bc", None, "unweighted"),
    ]
    records += [(3, "x y", None, "web")] * 2 + [
        (None, "1 2", None, "web"),
        (4, "word " * 200_000, None, "web"),
    ]
    weights_df = frame(
        spark,
        WEIGHTS_SCHEMA,
        [
            ("empty", 5.0),
            ("web", 1.0),
            ("web", 1.0),
            ("unweighted", None),
            ("absent", 9.0),
        ],
    )
    decisions_df = mix_sources(
        documents(spark, records), weights_df, budget_share=5, max_epochs=2
    ).decisions()
    assert rows(decisions_df, "doc_id", "size", "target", "taken") == [
        (None, 2, 400_012.0, 4),
        *[(0, 0, 0.0, 0), (1, 0, 0.0, 0), (2, 2, 0.0, 0)],
        *[(3, 2, 400_012.0, 4)] * 2,
        (4, 200_000, 400_012.0, 400_000),
    ]
    empty_mixture = build_standard_mixture(documents(spark, []))
    assert rows(empty_mixture.decisions()) == rows(empty_mixture.documents()) == []
