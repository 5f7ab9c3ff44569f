"""Test output writers, stored tables and the shared working directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from fleetmeter.errors import JobError
from fleetmeter.filesystem import FileSystem
from fleetmeter.sinks import output
from fleetmeter.sinks.appended_table import AppendOnlyTable
from fleetmeter.sinks.output import Output
from fleetmeter.sinks.stored_table import BatchId, StoredTable
from fleetmeter.workspace import shared_root
from tests.support import frame, read_csv_folder, rows, write_files

SCHEMA = "day int, key string, total bigint"


def add_up(totals):
    return totals.groupBy("day", "key").agg(expr("sum(total) AS total"))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path / "table"), SCHEMA, col("day"))


def test_upsert_rewrites_only_affected_partitions(spark, open_table):
    table, reader = open_table(), open_table()
    assert rows(reader.read()) == []
    table.accumulate(
        frame(spark, SCHEMA, [(-1, "a", 1), (2, "a", 1), (2, None, 1)]),
        add_up,
        BatchId(0),
    )
    previous_folders = table.version.folders
    table.accumulate(
        frame(spark, SCHEMA, [(2, None, 5), (3, "b", 1)]), add_up, BatchId(1)
    )

    assert rows(reader.read()) == [(-1, "a", 1), (2, None, 6), (2, "a", 1), (3, "b", 1)]
    assert table.version.folders["-1"] == previous_folders["-1"]
    assert table.superseded_folders() == [f"{table.folder}/{previous_folders['2']}"]


def test_batch_replay_is_idempotent(spark, open_table):
    for batch_number in (0, 0, 1, 0, 1):
        open_table().accumulate(
            frame(spark, SCHEMA, [(1, "a", 1)]), add_up, BatchId(batch_number)
        )
    assert rows(open_table().read()) == [(1, "a", 2)]


def test_batch_ids_are_tracked_per_source(spark, open_table):
    for batch_id in (
        BatchId(5, "a"),
        BatchId(0, "b"),
        BatchId(5, "a"),
        BatchId(0, "b"),
    ):
        open_table().accumulate(frame(spark, SCHEMA, [(1, "a", 1)]), add_up, batch_id)
    assert rows(open_table().read()) == [(1, "a", 2)]


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "table"), "id bigint")
    with pytest.raises(PySparkException):
        table.append(spark.range(9).filter("assert_true(id < 8) IS NULL"), "first")
    assert rows(table.read()) == []
    for batch_id in ("first", "second", "first"):
        table.append(spark.range(1), batch_id)
    assert rows(table.read()) == [(0,), (0,)]


def test_replace_with_no_rows_clears_partition(spark, open_table):
    table = open_table()
    table.insert(frame(spark, SCHEMA, [(1, "a", 1), (2, "a", 1)]))
    table.replace([1], frame(spark, SCHEMA, []))
    assert rows(open_table().read()) == [(2, "a", 1)]


def test_failed_update_leaves_table_unchanged(spark, open_table, monkeypatch):
    updates_df = frame(spark, SCHEMA, [(1, "a", 1), (2, "a", 1)])
    open_table().accumulate(updates_df, add_up, BatchId(0))
    with pytest.raises(PySparkException):
        open_table().replace(
            [1, 2],
            open_table().read().filter("assert_true(day = 1) IS NULL"),
            BatchId(1),
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "move", lambda *_: 1 / 0)
        open_table().accumulate(updates_df, add_up, BatchId(1))
    assert rows(open_table().read()) == [(1, "a", 1), (2, "a", 1)]

    open_table().accumulate(updates_df, add_up, BatchId(1))
    assert rows(open_table().read()) == [(1, "a", 2), (2, "a", 2)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    records = list(
        enumerate(
            [
                " padded ",
                'a "quoted", word',
                "back\\slash\\",
                "two\nlines",
                "a\r\nb",
                "größe",
                "#",
                None,
            ]
        )
    )
    writer = Output(str(tmp_path))
    writer.csv("texts", frame(spark, "id int, text string", records), ["id"])
    assert read_csv_folder(tmp_path / "texts")[1:] == [
        [str(row_id), text or ""] for row_id, text in records
    ]
    assert rows(writer.read_csv(spark, ["texts"], "id int, text string")) == records


def test_writer_overwrites_only_its_own_output(spark, tmp_path):
    writer = Output(write_files(tmp_path, {"theirs/data.csv": "kept"}))
    assert [writer.table("ours", spark.range(count)).count() for count in (3, 2)] == [
        3,
        2,
    ]
    with pytest.raises(JobError, match="not replaced"):
        writer.table("theirs", spark.range(1))
    assert (tmp_path / "theirs/data.csv").read_text() == "kept"


def test_large_export_is_sorted_across_part_files(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    Output(str(tmp_path)).csv(
        "numbers", spark.range(1_000).selectExpr("id * 7 % 1000 AS id"), ["id"]
    )
    assert len(list((tmp_path / "numbers").glob("part-*.csv"))) > 1
    assert read_csv_folder(tmp_path / "numbers")[1:] == [
        [str(row_id)] for row_id in range(1_000)
    ]


def test_all_notices_are_stored_and_logging_is_capped(spark, tmp_path, caplog):
    assert Output(str(tmp_path)).notices("notices", spark.range(100), "odd") == 100
    assert spark.read.parquet(str(tmp_path / "notices")).count() == 100
    assert (
        len(caplog.records) == output.MAX_LOGGED_NOTICES + 1
        and "100 in all" in caplog.text
    )


def fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folders=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert [shared_root(session)] == session.sparkContext.folders == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_shared_root_falls_back_to_warehouse_dir(master):
    session = fake_session(master, {"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    assert (
        [shared_root(session)]
        == session.sparkContext.folders
        == ["hdfs:///warehouse/checkpoints"]
    )
