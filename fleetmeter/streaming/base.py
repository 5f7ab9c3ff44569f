"""Base class for checkpointed, resumable streams."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetmeter.errors import JobError
from fleetmeter.filesystem import FileSystem
from fleetmeter.functions.periods import as_utc
from fleetmeter.sinks.stored_table import BatchId, StoredTable
from fleetmeter.sources.tables import BATCH_BYTES, stream_table


class ResumableStream(ABC):
    """A stream that stores its tables and checkpoints in `folder` and resumes from them on restart.

    `settings` are the options that affect the stored rows, so they must not change after the first run.
    In streams that accept `partition_seconds`, each micro-batch rewrites the affected partitions: daily
    partitions suit a few runs per day, while more frequent batches need smaller ones.
    """

    source_table: ClassVar[str]
    arrival_column: ClassVar[str] = "received_at"

    def __init__(self, spark: SparkSession, folder: str, **settings: object):
        self.spark = spark
        self.folder = folder
        self._settings = settings

    def start(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `5 minutes`, or without one to process available data and stop."""
        self._pin_settings(cuts=[])
        return self._start(df, 0, trigger_interval)

    def catch_up(
        self,
        source: str,
        cutoffs: Sequence[datetime] = (),
        batch_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Stream a table's unprocessed files in place and return the result.

        `cutoffs` split the rows into arrival time ranges. The ranges are processed sequentially, each with
        its own checkpoint and with its bounds pushed down to the scan.
        """
        cutoffs, arrival_time = sorted(map(as_utc, cutoffs)), col(self.arrival_column)
        self._pin_settings(cuts=[cutoff.isoformat() for cutoff in cutoffs])
        for range_index, (since, until) in enumerate(pairwise([None, *cutoffs, None])):
            df = stream_table(self.spark, source, self.source_table, batch_bytes)
            if since:
                df = df.filter(arrival_time >= since)
            if until:
                df = df.filter((arrival_time < until) | arrival_time.isNull())
            self._start(df, range_index).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply row-level transformations. These run in the streaming plan, so filters are pushed down to the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch. The last batch is replayed on restart, and tables that already committed it skip it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all rows processed so far."""

    def _start(
        self, df: DataFrame, range_index: int, trigger_interval: str | None = None
    ) -> StreamingQuery:
        feed = f"stretch-{range_index}"
        writer = self.prepare(df).writeStream.option(
            "checkpointLocation", self._progress(range_index)
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_number: self.apply(
                batch_df, BatchId(batch_number, feed)
            )
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def _progress(self, range_index: int = 0) -> str:
        return f"{self.folder}/progress/stretch-{range_index}"

    def _last_batch(self, log_name: str) -> int:
        """Return the latest batch number that Spark has planned (`offsets`) or committed (`commits`), or -1 if none."""
        return max(
            map(
                int,
                filter(
                    str.isdigit,
                    FileSystem(self.spark).names(f"{self._progress()}/{log_name}"),
                ),
            ),
            default=-1,
        )

    def _table(self, name: str, schema: str, partition: Column) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, partition)

    def _pin_settings(self, **extra_settings: object) -> None:
        fs = FileSystem(self.spark)
        path = f"{self.folder}/settings.txt"
        settings = repr(self._settings | extra_settings)
        if not fs.exists(path):
            fs.publish_text(path, settings)
        elif (pinned := fs.read_text(path)) != settings:
            raise JobError(
                f"{self.folder} was built with {pinned}; other settings need a new folder"
            )
