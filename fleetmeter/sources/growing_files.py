"""A streaming source that tails text files as they are written, using file sizes in bytes as offsets.

A line belongs to the byte range that contains its LF. Ranges can therefore end anywhere, whether at a writer's
flush or at a task split: each line is read exactly once and in full, and a partial line is deferred until complete.

With log rotation, a name no longer identifies a file. Offsets then also store each file's leading bytes as a
fingerprint, which is used to track the file across renames and to detect a new file that reuses its name.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from fleetmeter.errors import MissingSourceError
from fleetmeter.executors import locate, pickled_by_value
from fleetmeter.filesystem import FileSystem

TASK_BYTES = 2**24
# Fingerprint length: enough to cover the instance and timestamp on a probe's first line.
HEAD_BYTES = 128

# Estimated cost of opening a file, in bytes read, so that many small files are also spread across tasks.
_FILE_OPEN_COST_BYTES = 2**15
_LOOKBACK_BYTES = 2**12
_MAX_OPEN_FILES = 32

# Maps each file's relative path to its `FileState` fields.
Offset = dict[str, list]


def tail_lines(
    spark: SparkSession,
    folder: str,
    task_bytes: int = TASK_BYTES,
    rotated: bool = False,
    accept_loss: bool = False,
) -> DataFrame:
    """Stream every complete line under `folder` as `value`, with `saved_as`, `saved_at` and `byte_offset`.

    Lines end with LF or CRLF. Names starting with `.` or `_` are ignored. A truncated file is read again from the
    start, and a renamed file is treated as new. Each micro-batch lists the directory and records all its files in
    the offset, so completed files should be archived regularly.

    With `rotated`, a file rotated by rename or copytruncate resumes from its previous offset. This costs one small
    read per changed file per batch. A copy listed before its original is truncated is treated as a new file.

    The stream fails if listed bytes are no longer available at read time. With `accept_loss`, which can be changed
    between runs, it instead emits a row with a null `value` and the byte count in `lost_bytes`. While the directory
    itself is missing, such as during a mount outage, no files are treated as added or removed.
    """
    filesystem = FileSystem(spark)
    if not filesystem.exists(folder):
        raise MissingSourceError(f"no files to follow at {folder}")
    with pickled_by_value(__name__, locate.__module__):
        spark.dataSource.register(FileTailDataSource)
    options = {"task_bytes": task_bytes, "rotated": rotated, "accept_loss": accept_loss}
    return spark.readStream.load(
        format=FileTailDataSource.name(), folder=filesystem.qualified(folder), **options
    )


class FileState(NamedTuple):
    """A file's size, modification time in microseconds, and hex-encoded leading bytes (if read)."""

    size: int
    modified: int
    head: str = ""

    def continues(self, previous: "FileState") -> bool:
        return self.size >= previous.size and self.head.startswith(
            previous.head[: len(self.head)]
        )


class FileRange(NamedTuple):
    name: str
    start: int
    stop: int
    modified: int
    head: str


class FileTailDataSource(DataSource):
    def schema(self) -> str:
        return "value string, byte_offset bigint, saved_as string, saved_at timestamp, lost_bytes bigint"

    def streamReader(self, schema: StructType) -> "GrowthReader":
        flags = (self.options[name] == "true" for name in ("rotated", "accept_loss"))
        return GrowthReader(
            self.options["folder"], int(self.options["task_bytes"]), *flags
        )


class GrowthReader(DataSourceStreamReader):
    """Stream reader for appended data. The driver only lists and fingerprints files; tasks read the new bytes."""

    def __init__(
        self,
        folder: str,
        task_bytes: int,
        rotated: bool = False,
        accept_loss: bool = False,
    ):
        self.folder = folder
        self.task_bytes = task_bytes
        self.rotated = rotated
        self.accept_loss = accept_loss
        self._listed: Offset = {}

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        filesystem, root = locate(self.folder)
        listing = {
            info.path[len(root) + 1 :]: info
            for info in filesystem.get_file_info(fs.FileSelector(root, True, True))
        }
        if not listing and filesystem.get_file_info(root).type == fs.FileType.NotFound:
            return self._listed
        files = {
            name: [info.size, info.mtime_ns // 1000]
            for name, info in sorted(listing.items())
            if info.is_file
            and not any(segment.startswith((".", "_")) for segment in name.split("/"))
        }
        if not self.rotated:
            self._listed = files
            return files

        def read_file_state(name: str) -> list | None:
            if self._listed.get(name, [])[:2] == files[name]:
                return self._listed[name]
            with suppress(FileNotFoundError), filesystem.open_input_file(
                f"{root}/{name}"
            ) as file:
                if file.size() >= files[name][0]:
                    return [
                        *files[name],
                        file.read(min(files[name][0], HEAD_BYTES)).hex(),
                    ]
            # The file was rotated after the listing. Keep its previous state so the next batch can match it.
            return self._listed.get(name)

        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            states = list(pool.map(read_file_state, files))
        if None in states:
            return self.latestOffset()
        self._listed = dict(zip(files, states))
        return self._listed

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        tasks, remaining_bytes = [[]], self.task_bytes
        for file_range in self._growth(start, end):
            if remaining_bytes <= 0:
                tasks.append([])
                remaining_bytes = self.task_bytes
            tasks[-1].append(file_range)
            remaining_bytes -= (
                file_range.stop - file_range.start + _FILE_OPEN_COST_BYTES
            )
        return [InputPartition(file_ranges) for file_ranges in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, root = locate(self.folder)
        for file_range in partition.value:
            name, start, stop, _, fingerprint = file_range
            if (
                file := _open_listed_file(
                    filesystem, f"{root}/{name}", stop, bytes.fromhex(fingerprint)
                )
            ) is None:
                if not self.accept_loss:
                    raise FileNotFoundError(
                        f"{self.folder}/{name} was removed, truncated or rotated away before its bytes from {start} "
                        f"to {stop} were read; put it back or accept the loss"
                    )
                yield self._rows(file_range, [None], [start], lost_bytes=stop - start)
                continue
            with file:
                lines = file.read_at(stop - start, start).split(b"\n")[:-1]
                if not lines:
                    continue
                line_prefix = _read_partial_line(file, start)
            lines[0] = line_prefix + lines[0]
            lengths = np.array([len(line) + 1 for line in lines])
            values = [
                line.removesuffix(b"\r").decode(errors="replace") for line in lines
            ]
            yield self._rows(
                file_range,
                values,
                start - len(line_prefix) + lengths.cumsum() - lengths,
            )

    def _rows(
        self,
        file_range: FileRange,
        values: list,
        offsets: Sequence[int],
        lost_bytes: int = 0,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "value": pa.array(values, pa.string()),
                "byte_offset": offsets,
                "saved_as": pa.repeat(f"{self.folder}/{file_range.name}", len(values)),
                "saved_at": pa.repeat(
                    pa.scalar(file_range.modified, pa.timestamp("us", "UTC")),
                    len(values),
                ),
                "lost_bytes": pa.repeat(lost_bytes, len(values)),
            }
        )

    def _growth(self, start: Offset, end: Offset) -> Iterator[FileRange]:
        before, after = (
            {name: FileState(*state) for name, state in offset.items()}
            for offset in (start, end)
        )
        start_offsets = _resolve_start_offsets(before, after)
        for name, (size, modified, fingerprint) in after.items():
            for range_start in range(start_offsets.get(name, 0), size, self.task_bytes):
                yield FileRange(
                    name,
                    range_start,
                    min(range_start + self.task_bytes, size),
                    modified,
                    fingerprint,
                )


def _resolve_start_offsets(
    before: dict[str, FileState], after: dict[str, FileState]
) -> dict[str, int]:
    """Return the byte offset to resume each file from, matching by name first and by fingerprint if rotated."""
    non_empty = {name: old for name, old in before.items() if old.size}
    offsets = {
        name: old.size
        for name, old in non_empty.items()
        if name in after and after[name].continues(old)
    }
    unmatched = defaultdict(list)
    for name, old in non_empty.items():
        if name not in offsets and old.head:
            unmatched[old.head].append(old)
    lengths = {len(fingerprint) for fingerprint in unmatched}
    for name in sorted(after.keys() - offsets.keys()):
        candidates = (
            old
            for length in lengths
            for old in unmatched.get(after[name].head[:length], ())
        )
        if best_match := max(filter(after[name].continues, candidates), default=None):
            unmatched[best_match.head].remove(best_match)
            offsets[name] = best_match.size
    return offsets


def _open_listed_file(
    filesystem: fs.FileSystem, path: str, min_size: int, fingerprint: bytes
) -> pa.NativeFile | None:
    """Open the file listed at `path`, or return None if it is no longer available.

    If a `fingerprint` is given, also search sibling files in case the file was rotated.
    """

    def iter_candidate_paths() -> Iterator[str]:
        yield path
        if fingerprint:
            selector = fs.FileSelector(path.rpartition("/")[0], allow_not_found=True)
            siblings = (
                info.path for info in filesystem.get_file_info(selector) if info.is_file
            )
            yield from sorted(
                siblings, key=lambda sibling: (not sibling.startswith(path), sibling)
            )

    for candidate_path in iter_candidate_paths():
        with suppress(FileNotFoundError):
            file = filesystem.open_input_file(candidate_path)
            if (
                file.size() >= min_size
                and file.read_at(len(fingerprint), 0) == fingerprint
            ):
                return file
            file.close()
    return None


def _read_partial_line(file: pa.NativeFile, position: int) -> bytes:
    """Return the bytes from the start of the current line up to `position`."""
    lookback = min(_LOOKBACK_BYTES, position)
    while (
        b"\n" not in (buffer := file.read_at(lookback, position - lookback))
        and lookback < position
    ):
        lookback = min(2 * lookback, position)
    return buffer.rpartition(b"\n")[2]
