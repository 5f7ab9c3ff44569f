"""Helpers for building and checking small test corpora. All text is synthetic."""

import os
from collections.abc import Hashable, Iterable
from random import Random
from types import ModuleType

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fleetmeter.llm.tokens import vocabulary_path
from fleetmeter.sources.tables import table_path
from fleetmeter.workspace import working_table
from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """id key kept rows size count digest fingerprint content length prefix document origin copies score
    lang_pred verdict pool start ids node block payload record_id chunk n_chars weight target word
    _word _noted _salt""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]})


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) tuples and add the conflicting columns."""
    return with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, records))


def random_text(seed: int, words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(words)
    )


def tokenize_texts(
    vocabulary: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def brute_force_components(ids: list[Hashable], adjacency: np.ndarray) -> list[tuple]:
    """Compute connected components from an adjacency matrix by brute-force label propagation.

    Return sorted (id, degree, root, is_root) tuples, where root is the smallest ID in the component.
    """
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    labels = np.array(ids)
    while (
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ).tolist() != labels.tolist():
        labels = next_labels
    return sorted(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            labels.tolist(),
            (labels == ids).tolist(),
        )
    )


def spy_on_stored_row_counts(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, target_purpose: str
) -> list[int]:
    """Return a list that records the row count of each working table the module stores for `target_purpose`."""
    row_counts = []

    def working_table_spy(df: DataFrame, purpose: str) -> DataFrame:
        stored_df = working_table(df, purpose)
        if purpose == target_purpose:
            row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(module, "working_table", working_table_spy)
    return row_counts


def connect_duckdb_to_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        if os.path.exists(path := table_path(data_dir, table)):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
            )
    return connection
