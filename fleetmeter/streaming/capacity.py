"""Streaming aggregations over audit events and log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fleetmeter.functions.periods import DAY_SECONDS, to_period_index
from fleetmeter.plans.capacity import capacity_errors
from fleetmeter.sinks.stored_table import BatchId
from fleetmeter.streaming.base import ResumableStream


class CapacityErrorStream(ResumableStream):
    """Maintains deduplicated capacity error counts per region and 30-minute window."""

    source_table = "api_logs"

    def __init__(
        self, spark: SparkSession, folder: str, partition_seconds: int = DAY_SECONDS
    ):
        super().__init__(spark, folder, partition_seconds=partition_seconds)
        # A redelivered event keeps its original event time, so duplicates fall in the same partition.
        partition = to_period_index(col("bin_start"), partition_seconds)
        self.events = self._table(
            "events", "event_id bigint, region string, bin_start timestamp", partition
        )
        self.counts = self._table(
            "counts",
            "region string, bin_start timestamp, error_count bigint",
            partition,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return capacity_errors(df)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.events.accumulate(batch_df, lambda events: events.distinct(), batch_id)
        stale_partitions = self.events.ahead_of(self.counts)
        counts = (
            self.events.read(stale_partitions)
            .groupBy("region", "bin_start")
            .agg(expr("count(*) AS error_count"))
        )
        self.counts.replace(stale_partitions, counts, self.events.as_batch())

    def result(self) -> DataFrame:
        return self.counts.read()
