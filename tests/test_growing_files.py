"""Tests for tailing files as they are written. All test data is synthetic."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fleetmeter.executors import to_arrow_uri
from fleetmeter.jobs.landing import follow_probe_files
from fleetmeter.sources.growing_files import GrowthReader
from fleetmeter.sources.tables import load
from fleetmeter.streaming.telemetry import ProbeTailStream
from tests.support import rows, write_files


def append_bytes(file: Path, content: bytes) -> None:
    with file.open("ab") as stream:
        stream.write(content)


def read_between(reader: GrowthReader, start: dict, end: dict) -> list[tuple]:
    batches = (
        batch
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
    )
    return [
        (row["byte_offset"], row["value"])
        for batch in batches
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(("growth", "task_bytes"), [(1, 100), (7, 3), (100, 5)])
def test_reads_complete_lines_exactly_once_across_split_boundaries(
    tmp_path, growth, task_bytes
):
    content = "größe\n\n結果 😀\r\nlast but one\nunfinished".encode()
    reader = GrowthReader(f"file:{tmp_path}", task_bytes)
    actual = []
    offset = reader.initialOffset()
    for start in range(0, len(content), growth):
        append_bytes(tmp_path / "a 100%.txt", content[start : start + growth])
        previous_offset = offset
        offset = reader.latestOffset()
        actual += read_between(reader, previous_offset, offset)
    assert actual == [(0, "größe"), (8, ""), (9, "結果 😀"), (22, "last but one")]


def test_batch_is_unaffected_by_later_appends(tmp_path):
    reader = GrowthReader(f"file:{tmp_path}", 2**20)
    file = tmp_path / "probe"
    append_bytes(file, b"first\n" + b"x" * 50_000)
    start = reader.latestOffset()
    append_bytes(file, b"\nhalf")
    end = reader.latestOffset()
    append_bytes(file, b" done\n")
    assert read_between(reader, start, end) == [(6, "x" * 50_000)]


def test_ignores_hidden_files_and_reads_truncated_file_from_start(tmp_path):
    write_files(tmp_path, {"a/b": "long line\n", ".draft": "x\n", "_work/c": "x\n"})
    reader = GrowthReader(f"file:{tmp_path}", 99)
    start = reader.latestOffset()
    write_files(tmp_path, {"a/b": b"n\xffw\n"})
    assert list(start) == ["a/b"] and read_between(
        reader, start, reader.latestOffset()
    ) == [(0, "n\ufffdw")]


def rotate(file: Path, by_copy: bool) -> None:
    """Rotate a log: increment the backup suffixes, copy or rename the file to `.1`, and leave an empty file."""
    for suffix in range(len(list(file.parent.glob(f"{file.name}.*"))), 0, -1):
        Path(f"{file}.{suffix}").rename(f"{file}.{suffix + 1}")
    if by_copy:
        Path(f"{file}.1").write_bytes(file.read_bytes())
    else:
        file.rename(f"{file}.1")
    file.write_bytes(b"")


@pytest.mark.parametrize("seed", range(20))
def test_reads_lines_exactly_once_across_log_rotations(tmp_path, seed):
    rng, expected, actual, offset = Random(seed), [], [], {}
    pending_bytes = {tmp_path / name: b"" for name in ("a.log", "b.log")}

    def append_and_rotate() -> None:
        for file in rng.choices(list(pending_bytes), k=rng.randrange(8)):
            append_bytes(file, pending_bytes[file])
            if rng.random() < 0.2:
                rotate(file, by_copy=rng.random() < 0.5)
            expected.append(
                f"{file.name} {len(expected):04d} {'é' * rng.randrange(60)}"
            )
            line = f"{expected[-1]}\n".encode()
            split_index = rng.randint(10, len(line))
            append_bytes(file, line[:split_index])
            pending_bytes[file] = line[split_index:]

    for _ in range(12):
        append_and_rotate()
        reader = GrowthReader(f"file:{tmp_path}", 50, rotated=True)
        previous_offset = offset
        offset = reader.latestOffset()
        append_and_rotate()
        actual += read_between(reader, previous_offset, offset)
    for file, remainder in pending_bytes.items():
        append_bytes(file, remainder)
    actual += read_between(reader, offset, reader.latestOffset())
    assert sorted(line for _, line in actual) == sorted(expected)


def test_distinguishes_files_with_same_prefix_and_fails_on_data_loss(tmp_path):
    reader, header = GrowthReader(f"file:{tmp_path}", 2**20, rotated=True), "#" * 200
    write_files(tmp_path, {"a": f"{header}\n"})
    start = reader.latestOffset()
    write_files(tmp_path, {"b": f"{header}\nown\n"})
    end = reader.latestOffset()
    assert read_between(reader, start, end) == [(0, header), (201, "own")]
    write_files(tmp_path, {"b": "overwritten\n" * 50})
    with pytest.raises(FileNotFoundError, match="rotated away"):
        read_between(reader, start, end)


def test_lands_only_unread_lines_from_rotated_probe_file(spark, tmp_path):
    lines = [
        f"i-1\t2026-02-10T11:00:0{second}Z\t4\t8\t{second}\n".encode()
        for second in range(4)
    ]
    source = write_files(tmp_path / "probes", {"1.log": lines[0] + lines[1][:9]})
    data = str(tmp_path / "data")
    follow_probe_files(spark, source, data, rotated=True)
    append_bytes(tmp_path / "probes/1.log", lines[1][9:])
    rotate(tmp_path / "probes/1.log", by_copy=False)
    append_bytes(tmp_path / "probes/1.log", lines[2] + lines[3])
    assert rows(follow_probe_files(spark, source, data, rotated=True), "line_text") == [
        ("0",),
        ("1",),
        ("2",),
        ("3",),
    ]


def test_lands_appended_lines_exactly_once_across_restarts_and_failure(
    spark, tmp_path, monkeypatch
):
    def make_line(instance_id: str, text: str) -> bytes:
        return f"{instance_id}\t2026-02-10T11:00:00Z\t4\t8\t{text}\n".encode()

    def run_stream() -> list[tuple]:
        return rows(
            follow_probe_files(spark, source, data),
            "instance_id",
            "byte_offset",
            "line_text",
        )

    first = make_line("i-1", " 1\t2 ")
    second = make_line("i-1", "größe")
    original_apply = ProbeTailStream.apply
    source = write_files(tmp_path / "probes", {"1.log": first + second[:-5]})
    data = str(tmp_path / "data")
    assert run_stream() == [("i-1", 0, " 1\t2 ")]

    def apply_then_fail(*args) -> None:
        original_apply(*args)
        raise OSError("stopped before the batch was committed")

    append_bytes(tmp_path / "probes/1.log", second[-5:] + b"noise\n")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ProbeTailStream, "apply", apply_then_fail)
        run_stream()
    append_bytes(tmp_path / "probes/2.log", make_line("i-2", "") + b"i-2\t2026")
    assert run_stream() == [
        ("i-1", 0, " 1\t2 "),
        ("i-1", len(first), "größe"),
        ("i-2", 0, ""),
    ]
    assert load(spark, data, "telemetry_lines").count() == 3
    assert rows(spark.read.parquet(f"{data}/notices/followed_lines"), "value") == [
        ("noise",)
    ]


@pytest.mark.parametrize("rotated", [False, True])
def test_temporarily_missing_directory_is_not_reprocessed(tmp_path, rotated):
    write_files(tmp_path, {"mount/a": "one\n"})
    reader = GrowthReader(f"file:{tmp_path}/mount", 99, rotated)
    start = reader.latestOffset()
    (tmp_path / "mount").rename(tmp_path / "away")
    outage_offset = reader.latestOffset()
    (tmp_path / "away").rename(tmp_path / "mount")
    append_bytes(tmp_path / "mount/a", b"two\n")
    assert outage_offset == start and read_between(
        reader, outage_offset, reader.latestOffset()
    ) == [(4, "two")]


@pytest.mark.parametrize("rotated", [False, True])
@pytest.mark.parametrize(
    "lose",
    [Path.unlink, lambda file: file.write_text("new\n")],
    ids=["removed", "truncated"],
)
def test_fails_on_data_loss_unless_accept_loss_is_set(tmp_path, rotated, lose):
    write_files(tmp_path, {"a": "one\ntwo\n", "b": "kept\n"})
    strict, lenient = (
        GrowthReader(f"file:{tmp_path}", 99, rotated, accept_loss)
        for accept_loss in (False, True)
    )
    end = strict.latestOffset()
    lose(tmp_path / "a")
    with pytest.raises(FileNotFoundError, match="bytes from 0 to 8"):
        read_between(strict, {}, end)
    assert read_between(lenient, {}, end) == [(0, None), (0, "kept")]


@pytest.mark.parametrize("stored", [False, True])
def test_stream_recovers_after_file_in_uncommitted_batch_is_deleted(
    spark, tmp_path, monkeypatch, stored
):
    files = {
        f"{name}.log": f"i-1\t2026-02-10T11:00:00Z\t4\t8\t{name}\n" for name in "ab"
    }
    original_apply = ProbeTailStream.apply
    source = write_files(tmp_path / "probes", files)
    data = str(tmp_path / "data")

    def fail_before_commit(*args) -> None:
        if stored:
            original_apply(*args)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ProbeTailStream, "apply", fail_before_commit)
        follow_probe_files(spark, source, data)
    (tmp_path / "probes/a.log").unlink()
    if stored:
        assert rows(follow_probe_files(spark, source, data), "line_text") == [
            ("a",),
            ("b",),
        ]
    else:
        with pytest.raises(StreamingQueryException, match="accept the loss"):
            follow_probe_files(spark, source, data)
        assert rows(
            follow_probe_files(spark, source, data, accept_loss=True), "line_text"
        ) == [("b",)]
        assert rows(spark.read.parquet(f"{data}/notices/lost_bytes"), "lost_bytes") == [
            (len(files["a.log"]),)
        ]
    assert rows(spark.read.parquet(f"{data}/notices/followed_lines")) == []


def test_converts_hadoop_paths_to_arrow_uris():
    assert to_arrow_uri("s3a://bucket/a b/100%") == "s3://bucket/a%20b/100%25"
    assert to_arrow_uri("hdfs://host:8020/data") == "hdfs://host:8020/data"
    assert to_arrow_uri("file:/data") == "file:///data"
