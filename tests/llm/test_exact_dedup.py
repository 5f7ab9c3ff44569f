from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from fleetmeter.llm import exact_dedup
from fleetmeter.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents, spy_on_stored_row_counts
from tests.support import rows

LONG_TEXT = "x" * 1_000_000
RECORDS = [
    *[(0, None), (1, "")],
    *[(2, f"{LONG_TEXT}a"), (3, f"{LONG_TEXT}b"), (4, f"{LONG_TEXT}a")],
    *[(5, "Word"), (6, "word"), (7, "word ")],
    *[(8, "twice"), (8, "twice"), (None, "twice")],
    *[
        (9, "\xe9"),
        (9, "own"),
        (10, "e\N{COMBINING ACUTE ACCENT}"),
        (11, "\xe9"),
        (None, "alone"),
    ],
]


def test_finds_duplicate_groups_in_edge_case_rows(spark):
    assert rows(
        find_exact_duplicates(documents(spark, RECORDS)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        *[(None, None, 1, True), (None, 8, 3, False)],
        *[(0, 1, 2, False), (1, 1, 2, True)],
        *[(2, 4, 2, False), (3, 3, 1, True), (4, 4, 2, True)],
        *[(5, 5, 1, True), (6, 6, 1, True), (7, 7, 1, True), (8, 8, 3, True)],
        *[(9, 9, 1, True), (9, 11, 2, False), (10, 10, 1, True), (11, 11, 2, True)],
    ]


def test_keeps_one_full_row_per_distinct_text(spark):
    input_df = documents(spark, RECORDS)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert rows(deduped_df, "doc_id", "key") == [
        (doc_id, "key") for doc_id in (None, 1, 3, 4, 5, 6, 7, 8, 9, 10, 11)
    ]
    assert rows(deduped_df.filter("doc_id = 9"), "text") == [("own",)]
    assert rows(drop_exact_duplicates(input_df.limit(0))) == []


def test_computes_full_digest_only_for_duplicate_candidates(spark):
    texts = [
        "alone in length",
        "same length 1",
        "SAME length 2",
        "one prefix a",
        "one prefix b",
    ]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), prefix_bytes=4
    )
    digests_df = spark.read.parquet(
        *(path for path in result_df.inputFiles() if "/digests-" in path)
    )
    assert rows(digests_df.filter("digest IS NOT NULL"), "doc_id") == [(3,), (4,)]
    assert set(rows(result_df, "kept")) == {(True,)}


def test_skips_hashing_texts_pruned_by_earlier_stages(spark, monkeypatch):
    def add_guard(hash_fn):
        def guarded_hash(column, *args):
            column = col(column) if isinstance(column, str) else column
            is_forbidden = column.cast("string").isin(
                "alon", "alone in length", "same length 1", "SAME length 2"
            )
            return hash_fn(
                when(is_forbidden, raise_error("hashed in vain")).otherwise(column),
                *args,
            )

        return guarded_hash

    for name in ("sha2", "xxhash64"):
        monkeypatch.setattr(F, name, add_guard(getattr(F, name)))
    texts = ["alone in length", "same length 1", "SAME length 2", "a copy", "a copy"]
    deduped_df = drop_exact_duplicates(
        documents(spark, enumerate(texts)), prefix_bytes=4
    )
    assert rows(deduped_df, "doc_id") == [(0,), (1,), (2,), (4,)]


def test_handles_heavily_skewed_duplicates(spark, monkeypatch):
    stored_row_counts = spy_on_stored_row_counts(monkeypatch, exact_dedup, "outlines")
    input_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    counts_df = find_exact_duplicates(input_df).groupBy("group_size", "kept").count()
    assert rows(counts_df) == [
        (1, True, 20_000),
        (10_000, False, 9_999),
        (10_000, True, 1),
    ]
    assert stored_row_counts == [20_001]
