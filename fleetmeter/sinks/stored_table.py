"""Versioned Parquet tables with upsert support, for batch and streaming jobs.

An update is copy-on-write: it rewrites only the affected partitions, then commits a small version file
that maps every partition to its current directory. The update is invisible until that file exists, so a
job can fail at any point and safely be rerun. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from fleetmeter.filesystem import FileSystem
from fleetmeter.sources.tables import empty_frame
from fleetmeter.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_BUCKETS = 8

CombineFn = Callable[[DataFrame], DataFrame]


def hash_bucket(key: str, num_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Return a hash partition expression for tables without a time column.

    Bucketing limits how much data an update rewrites; it does not limit write parallelism.
    """
    return pmod(xxhash64(key), lit(num_buckets))


class BatchId(NamedTuple):
    """Idempotency key for an update. Batches of the same `feed` must arrive in ascending order."""

    number: int
    feed: str = "all"

    def __str__(self) -> str:
        return f"{self.feed}-{self.number}"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot, including the last committed batch of each feed.

    Records each partition's directory and the version in which the partition last changed.
    """

    number: int = 0
    batches: dict[str, int] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A versioned table at `folder`, partitioned by a low-cardinality integer expression (day, month or bucket).

    `partition_expr` must be the same every time the table is opened. Updates that are not inherently
    idempotent should pass a `batch_id`; batches that are already committed are skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition_expr: Column
    ):
        self.folder = folder
        self._spark = spark
        self._schema = schema
        self._partition = partition_expr
        self._files = FileSystem(spark)
        file_names = self._files.names(f"{folder}/versions")
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self._known = self._load(max(versions)) if versions else TableVersion()

    @property
    def version(self) -> TableVersion:
        """The latest version, including any committed by another process."""
        while self._files.exists(self._version_file(self._known.number + 1)):
            self._known = self._load(self._known.number + 1)
        return self._known

    def partitions(self) -> set[int]:
        return set(map(int, self.version.folders))

    def as_batch(self) -> BatchId:
        """Return the current version as a batch ID for incrementally refreshing a downstream table."""
        return BatchId(self.version.number, "upstream")

    def ahead_of(self, downstream: "StoredTable") -> set[int]:
        """Return the partitions that have changed since `downstream` was last refreshed from this table."""
        last_synced = downstream.version.batches.get(self.as_batch().feed, 0)
        return {
            int(partition)
            for partition, version in self.version.changed_in.items()
            if version > last_synced
        }

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        folders = self.version.folders
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        if not selected:
            return empty_frame(self._spark, self._schema)
        paths = [
            f"{self.folder}/{folders[partition]}" for partition in sorted(selected)
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def merge(
        self, df: DataFrame, combine: CombineFn, batch_id: BatchId | None = None
    ) -> None:
        """Upsert `df`, rewriting only the affected partitions.

        `combine` receives the union of the incoming rows and the existing rows of those partitions, and
        returns the partitions' new contents. Columns missing from either side are filled with nulls.
        """
        if self._holds(batch_id):
            return
        affected = []
        if self.partitions():
            changes = materialize(df, partitions=collect_set(self._partition))
            df = changes.frame
            affected = list(changes.measures["partitions"])
            if not affected and not batch_id:
                return
        self.replace(
            affected,
            combine(self.read(affected).unionByName(df, allowMissingColumns=True)),
            batch_id,
        )

    def accumulate(
        self, df: DataFrame, aggregate: CombineFn, batch_id: BatchId | None = None
    ) -> None:
        """Pre-aggregate `df`, then `merge` it with the same aggregation. `aggregate` must accept its own output."""
        self.merge(aggregate(df), aggregate, batch_id)

    def insert(self, df: DataFrame) -> None:
        """Insert rows without deduplication. Their keys must not already exist in the table."""
        self.merge(df, lambda combined_df: combined_df)

    def replace(
        self, partitions: Iterable[int], df: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Overwrite the given partitions, and any others present in `df`, with the rows of `df`."""
        if self._holds(batch_id):
            return
        current = self.version
        data_dir = f"data/{current.number + 1:010d}-{uuid4().hex}"
        df.withColumn("part", self._partition).write.partitionBy("part").parquet(
            f"{self.folder}/{data_dir}"
        )

        written = self._partition_folders(data_dir)
        changed = {*map(str, partitions), *written}
        unchanged = {
            partition: path
            for partition, path in current.folders.items()
            if partition not in changed
        }
        version = current.number + 1
        batches = current.batches | (
            {batch_id.feed: batch_id.number} if batch_id else {}
        )
        updated = TableVersion(
            version,
            batches,
            unchanged | written,
            current.changed_in | dict.fromkeys(changed, version),
        )
        self._files.publish_text(
            self._version_file(updated.number), json.dumps(asdict(updated))
        )
        self._known = updated

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories, which a retention policy can delete once active readers finish."""
        current = self.version
        active_paths = set(current.folders.values())
        return [
            f"{self.folder}/{path}"
            for version_dir in sorted(self._files.names(f"{self.folder}/data"))
            if int(version_dir.partition("-")[0]) <= current.number
            for path in self._partition_folders(f"data/{version_dir}").values()
            if path not in active_paths
        ]

    def _holds(self, batch_id: BatchId | None) -> bool:
        is_committed = (
            batch_id is not None
            and batch_id.number <= self.version.batches.get(batch_id.feed, -1)
        )
        if is_committed:
            log.info(
                "%s holds the batch %s already; it is skipped",
                self.folder,
                str(batch_id),
            )
        return is_committed

    def _partition_folders(self, data_dir: str) -> dict[str, str]:
        names = self._files.names(f"{self.folder}/{data_dir}")
        return {
            name.removeprefix("part="): f"{data_dir}/{name}"
            for name in names
            if name.startswith("part=")
        }

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010d}.json"

    def _load(self, version: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._files.read_text(self._version_file(version)))
        )
