"""Test that index searches match a full scan while reading only a fraction of the keys. All keys are synthetic."""

from random import Random

import pytest
from pyspark.sql import DataFrame

from fleetmeter.errors import MissingSourceError
from fleetmeter.filesystem import FileSystem
from fleetmeter.jobs.benchmarks import (
    compact_search_index,
    search_index,
    update_search_index,
)
from fleetmeter.plans import listing
from fleetmeter.sinks.appended_table import AppendOnlyTable
from fleetmeter.sinks.search_index import NGRAM_BUCKETS, SearchIndex
from tests.support import frame, rows, write_files

TERMS = [
    "FLAME",
    "übersicht",
    "結果",
    "7Z",
    "😀x",
    "s//",
    "abcd",
    "a%",
    "nothing",
    "x",
    "",
]


def keys(spark, *object_keys: str | None) -> DataFrame:
    return frame(spark, "object_key string", [(key,) for key in object_keys])


def get_scan_metrics(df: DataFrame) -> tuple[int, int]:
    """Execute the query and return the total file count and output row count of its file scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf.metrics()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.metrics().contains("numFiles")
    ]
    return tuple(
        sum(scan.apply(metric).value() for scan in scans)
        for metric in ("numFiles", "numOutputRows")
    )


def test_updated_index_matches_full_scan_of_remaining_keys(spark, tmp_path):
    initial = [
        "a/Flame.svg",
        " a/Flame.svg",
        "flame/",
        "ÜBERSICHT/結果",
        "logs//b.7z",
        "abc/bcd",
        "gone/flame",
        "",
        None,
    ]
    added = ["flame/deep/c", "😀x", "a/Flame.svg", "7", "a%b", "never/flame"]
    removed = ["gone/flame", " a/Flame.svg", "never/flame", "unknown"]
    index = SearchIndex(spark, str(tmp_path), block_keys=2, shelf_blocks=2)
    index.update(keys(spark, *initial), keys(spark))
    for _ in range(2):
        index.update(keys(spark, *added), keys(spark, *removed))
    assert index.updates == 2

    remaining = keys(spark, *({*initial, *added} - {*removed, None}))
    expected = sorted(
        (term, *row) for term in TERMS for row in rows(listing.search(remaining, term))
    )
    assert rows(index.search([*TERMS, "FLAME"])) == expected
    assert {row[0] for row in expected} == set(TERMS) - {"abcd", "nothing"}


def test_search_prunes_unrelated_postings_and_entries(spark, tmp_path, setting):
    rng = Random(0)
    index = SearchIndex(spark, str(tmp_path), block_keys=10, shelf_blocks=10)
    object_keys = [
        f"runs/{run_id:04d}/{rng.getrandbits(40):x}.txt" for run_id in range(2_000)
    ]
    index.update(keys(spark, *object_keys, "runs/0777/Quux.svg"), keys(spark))
    setting("spark.sql.adaptive.enabled", "false")
    assert (
        get_scan_metrics(index.candidates(["quux"]))[0]
        <= 2
        < NGRAM_BUCKETS
        == len(index.postings.read().inputFiles())
    )
    candidate_entries = index.entries_to_test(["quux"])
    assert (
        get_scan_metrics(candidate_entries)[1] <= 100
        and candidate_entries.count() <= 10
    )


def test_interrupted_update_is_not_visible_until_retried(spark, tmp_path, monkeypatch):
    listings_dir = write_files(tmp_path, {"old": "a.log", "new": "b.log"})
    index_path = f"{tmp_path}/index"
    original_append = AppendOnlyTable.append

    def get_matching_paths() -> list[tuple]:
        return rows(search_index(spark, index_path, f"{tmp_path}/out", ["."]), "path")

    def fail_on_postings(table: AppendOnlyTable, *args) -> None:
        if table.folder.endswith("postings"):
            raise OSError("stopped between the two tables")
        original_append(table, *args)

    with pytest.raises(MissingSourceError):
        get_matching_paths()
    update_search_index(spark, index_path, f"{listings_dir}/old")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendOnlyTable, "append", fail_on_postings)
        update_search_index(
            spark, index_path, f"{listings_dir}/new", f"{listings_dir}/old"
        )
    assert get_matching_paths() == [("a.log",)]
    update_search_index(spark, index_path, f"{listings_dir}/new", f"{listings_dir}/old")
    assert get_matching_paths() == [("b.log",)]


def test_compaction_drops_removed_keys_recovers_from_failure_and_allows_updates(
    spark, tmp_path, monkeypatch
):
    def fail_on_publish(*args) -> None:
        raise OSError("stopped before the compacted index was named")

    old_index = SearchIndex(spark, str(tmp_path))
    old_index.update(keys(spark, "a.log", "b.log", "c.log"), keys(spark))
    old_index.update(keys(spark, "d.log"), keys(spark, "a.log", "b.log"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "publish_text", fail_on_publish)
        compact_search_index(spark, str(tmp_path))
    assert SearchIndex(spark, str(tmp_path)).updates == 2

    assert (
        rows(compact_search_index(spark, str(tmp_path)))
        == rows(old_index.keys())
        == [("c.log",), ("d.log",)]
    )
    index = SearchIndex(spark, str(tmp_path))
    assert (index.updates, index.entries.read().count()) == (1, 2)
    index.update(keys(spark, "a.log", "d.log"), keys(spark, "c.log"))
    assert rows(index.search([".LOG"]), "path") == [("a.log",), ("d.log",)]
