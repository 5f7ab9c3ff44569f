from collections import Counter

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, random_text, tokenize_texts
from tests.support import rows, write_parquet


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_records = [
        (i, random_text(i, 200, "aeinrst"), "xx", "few" if i < 20 else "many")
        for i in range(40)
    ]
    edge_cases = [
        (40, None),
        (41, "12 34", "xx"),
        (42, "中文"),
        (-1, clean_records[0][1]),
        (None, clean_records[1][1]),
        (43, f"{clean_records[2][1]} sat"),
    ]
    df, id_counts = (
        documents(spark, clean_records + edge_cases + clean_records[3:4]),
        {},
    )
    expected_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == expected_dtypes
        stage(spark, df, str(tmp_path)).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(doc_id for (doc_id,) in rows(df, "doc_id"))

    assert id_counts["language_id"] == Counter([*range(40), -1, None, 43, 3])
    assert id_counts["exact_dedup"] == Counter([*range(40), 43])
    assert id_counts["ngram_jaccard_join"] == Counter(range(40))
    assert Counter(doc_id < 20 for doc_id in id_counts["source_mixing"].elements()) == {
        True: 13,
        False: 27,
    }
    mixed_tokens = tokenize_texts(
        "byte_bpe_50k.json",
        (clean_records[doc_id][1] for doc_id in id_counts["source_mixing"].elements()),
        1,
    )
    assert sum(length for (length,) in rows(df, "length")) == sum(
        map(len, mixed_tokens)
    )


def test_handles_long_document_and_empty_corpus(spark, tmp_path):
    text = random_text(0, 200_000)
    for name, records, token_count in (
        (
            "long",
            [(1, text, "xx")],
            len(*tokenize_texts("byte_bpe_50k.json", [text], 1)),
        ),
        ("none", [], 0),
    ):
        write_parquet(tmp_path / name / "documents.parquet", DOCUMENT_SCHEMA, records)
        assert (
            sum(
                length
                for (length,) in rows(
                    corpus_pipeline.run(spark, str(tmp_path / name)), "length"
                )
            )
            == token_count
        )


def test_keeps_unlabelled_corpus_and_logs_warning(spark, caplog):
    input_df = documents(
        spark, [(0, "some words"), (1, None), (2, "12 34"), (3, "中文")]
    )
    assert rows(corpus_pipeline.identify_languages(spark, input_df, ""), "doc_id") == [
        (0,),
        (3,),
    ]
    assert "none is rejected for its language" in caplog.text
