"""Test the queries on the sample tables against their DuckDB SQL equivalents and direct tokenizer output."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from fleetmeter.llm import queries
from fleetmeter.llm.__main__ import main
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    connect_duckdb_to_corpus,
    random_text,
    tokenize_texts,
)
from tests.support import assert_same_rows, data_dir, rows, write_parquet


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(params=["sample", "planted"])
def folder(request, spark, tmp_path) -> str:
    if request.param == "sample":
        return data_dir("sf0.01")
    texts = [None, "", *(random_text(i % 7, 30 * (i % 11)) for i in range(200))]
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((40, 16))[rng.integers(40, size=200)] + rng.normal(
        0, 0.22, (200, 16)
    )
    write_parquet(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, enumerate(texts))
    write_parquet(
        tmp_path / "pages.parquet",
        "page_id long, html string, url string",
        enumerate(texts),
    )
    write_parquet(
        tmp_path / "embeddings.parquet",
        "vec_id long, embedding array<float>",
        enumerate([None, *vectors.tolist()]),
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.exact_copy_groups,
        queries.warc_round_trip,
    ],
)
def test_query_matches_duckdb(spark, folder, query):
    expected = (
        connect_duckdb_to_corpus(folder)
        .sql(queries.load_duckdb_sql(query.__name__))
        .to_arrow_table()
    )
    assert_same_rows(query(spark, folder), expected)


def test_token_checksums(spark):
    input_dir = data_dir("sf0.001")
    doc_ids, texts = zip(
        *rows(queries.load(spark, input_dir, "documents"), "doc_id", "text")
    )
    token_ids = tokenize_texts("word_bpe_49k.json", texts, 2)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(crc32, token_ids),
    )
    assert rows(queries.token_store_round_trip(spark, input_dir)) == list(expected)

    tokens_by_doc = dict(zip(doc_ids, tokenize_texts("byte_bpe_50k.json", texts, 1)))
    pieces = rows(
        queries.packed_sequences(spark, input_dir),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert all(
        checksum == crc32(tokens_by_doc[doc_id][start : start + length])
        for doc_id, start, length, checksum in pieces
    )
    assert sum(length for _, _, length, _ in pieces) == sum(
        map(len, tokens_by_doc.values())
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.language_predictions, 4, 2), (queries.lattice_likelihoods, 5, 1)],
)
def test_held_out_documents_do_not_leak_into_training(
    spark, tmp_path, query, folds, fold
):
    def score_training_rows(held_out_text: str, held_out_lang: str):
        held_out_mask = [
            zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in range(40)
        ]
        records = [
            (
                (doc_id, held_out_text, held_out_lang)
                if is_held_out
                else (doc_id, random_text(doc_id, 50), "xx")
            )
            for doc_id, is_held_out in enumerate(held_out_mask)
        ]
        write_parquet(
            tmp_path / held_out_lang / "documents.parquet", DOCUMENT_SCHEMA, records
        )
        result_df = query(spark, str(tmp_path / held_out_lang))
        assert rows(result_df, "doc_id", "held_out") == list(enumerate(held_out_mask))
        return result_df.filter("NOT held_out")

    assert_same_rows(
        score_training_rows(random_text(1, 50), "xx"),
        score_training_rows(random_text(2, 500), "yy"),
    )


def test_cli_writes_query_result(spark, tmp_path):
    main(
        [
            "page_main_texts",
            "--data-dir",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "page_main_texts"))
    assert_same_rows(output_df, queries.page_main_texts(spark, data_dir("sf0.001")))
