"""Append-only alerting feeds: each period is published once, after it closes, and is never updated.

A period's deadline is its end plus the allowed lateness. Rows arriving at or after the deadline go to a late-data
table. The period closes when any row has both its event time and arrival time at or after the deadline, so clock
skew on one producer cannot close it early. Open periods are held in Spark's state store and evicted when they close.
"""

import json
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.types import StructType

from fleetmeter.errors import JobError
from fleetmeter.filesystem import FileSystem
from fleetmeter.functions.periods import HALF_HOUR_SECONDS
from fleetmeter.plans.alarms import STANDARD_ALARMS, Alarm
from fleetmeter.plans.capacity import mentions_capacity_error
from fleetmeter.plans.lateness import (
    effective_arrival_time,
    is_on_time,
    period_end_second,
)
from fleetmeter.sinks.appended_table import AppendOnlyTable
from fleetmeter.sinks.stored_table import BatchId
from fleetmeter.sources.tables import BATCH_BYTES, SCHEMAS
from fleetmeter.streaming.base import ResumableStream

ALLOWED_LATENESS_SECONDS = 600

_WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


class Feed(ResumableStream):
    """Appends closed periods to the `feed` table and late rows, with their `period_end`, to the `late` table.

    Files should be delivered in row arrival order. If a file is delayed until after its period is published,
    its rows are also treated as late, so no row is silently dropped.
    """

    time_column: ClassVar[str]
    schema: ClassVar[str]
    late_schema: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
        **settings: object,
    ):
        if lateness_seconds < 0:
            raise JobError("the allowed lateness cannot be negative")
        super().__init__(spark, folder, lateness_seconds=lateness_seconds, **settings)
        self.lateness_seconds = lateness_seconds
        self.feed = AppendOnlyTable(spark, f"{folder}/feed", self.schema)
        self.late = AppendOnlyTable(
            spark, f"{folder}/late", f"{self.late_schema}, period_end timestamp"
        )

    @abstractmethod
    def watches(self) -> Sequence[Column]:
        """Return one struct column per watch rule, containing its `period_seconds`; null for non-matching rows."""

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate on-time rows, which include their watch rule's fields, by window to produce the feed."""

    def catch_up(
        self,
        source: str,
        split_points: Sequence[datetime] = (),
        batch_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        if split_points:
            raise JobError(
                "a feed has one state, so its source cannot be cut into stretches"
            )
        return super().catch_up(source, split_points, batch_bytes)

    def prepare(self, df: DataFrame) -> DataFrame:
        # Spark closes windows using the minimum of a query's watermarks, which is always the one on `clock`.
        if self.spark.conf.get(_WATERMARK_POLICY) != "min":
            raise JobError(f"a feed needs the default of {_WATERMARK_POLICY}")
        event_time = col(self.time_column)
        arrival_time = col(self.arrival_column)
        delay = f"{self.lateness_seconds} seconds"
        with_clock_df = df.withColumn(
            "clock", effective_arrival_time(event_time, arrival_time)
        )
        arrivals_df = self._watched(with_clock_df.withWatermark("clock", delay))
        closed_df = self.summarise(
            self._watched(df.withWatermark(self.time_column, delay)).filter("on_time")
        )
        arrival_struct = struct(*StructType.fromDDL(self.late.schema).names).alias(
            "arrived"
        )
        return closed_df.select(struct("*").alias("closed")).unionByName(
            arrivals_df.select(arrival_struct, "on_time"), True
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        is_behind_watermark = col("arrived.period_end") <= self._watermark(
            batch_id.number - 1
        )
        output_df = batch_df.filter(
            isnotnull("closed") | ~col("on_time") | is_behind_watermark
        ).persist()
        try:
            # Counting evaluates the full batch, which Spark needs to commit state even if both tables already have the batch.
            counts = output_df.selectExpr(
                "count(closed) AS closed", "count(arrived) AS arrived"
            ).first()
            for struct_name, table in (("closed", self.feed), ("arrived", self.late)):
                if counts[struct_name]:
                    table.append(
                        output_df.filter(isnotnull(struct_name)).select(
                            f"{struct_name}.*"
                        ),
                        str(batch_id),
                    )
        finally:
            output_df.unpersist()

    def result(self) -> DataFrame:
        return self.feed.read()

    def closed_until(self) -> Column:
        """Return the last committed batch's watermark. All periods ending at or before it have been published."""
        return self._watermark(self._last_batch("commits"))

    def _watched(self, df: DataFrame) -> DataFrame:
        # A filter would be pushed down below the watermark, so non-matching rows would no longer advance it.
        matched_df = df.select("*", inline(array_compact(array(*self.watches()))))
        period_end = period_end_second(col(self.time_column), col("period_seconds"))
        on_time = is_on_time(
            col(self.arrival_column), period_end, self.lateness_seconds
        )
        return matched_df.withColumns(
            {"period_end": timestamp_seconds(period_end), "on_time": on_time}
        )

    def _watermark(self, batch_number: int) -> Column:
        """Return the watermark a batch used to close periods, which the next batch uses to drop late rows."""
        if batch_number < 0:
            return timestamp_millis(lit(0))
        offset_log = FileSystem(self.spark).read_text(
            f"{self._progress()}/offsets/{batch_number}"
        )
        return timestamp_millis(
            lit(json.loads(offset_log.splitlines()[1])["batchWatermarkMs"])
        )


class CapacityErrorFeed(Feed):
    """Publishes the number of distinct capacity errors per region and half hour."""

    source_table = "api_logs"
    time_column = "event_time"
    schema = "region string, bin_start timestamp, error_count bigint"
    late_schema = SCHEMAS["api_logs"]

    def watches(self) -> Sequence[Column]:
        return [
            when(
                mentions_capacity_error(),
                struct(lit(HALF_HOUR_SECONDS).alias("period_seconds")),
            )
        ]

    def summarise(self, df: DataFrame) -> DataFrame:
        # The window is the only event-time column, so deduplication state is retained exactly until the window closes.
        events_df = df.select(
            "event_id", "region", window("event_time", f"{HALF_HOUR_SECONDS} seconds")
        ).dropDuplicates()
        counts_df = events_df.groupBy("region", "window").count()
        return counts_df.selectExpr(
            "region", "window.start AS bin_start", "count AS error_count"
        )

    def result(self) -> DataFrame:
        """Return the published count and the number of distinct late events for each closed half hour."""
        bin_start = timestamp_seconds(
            unix_seconds("period_end") - HALF_HOUR_SECONDS
        ).alias("bin_start")
        late_df = self.late.read().filter(col("period_end") <= self.closed_until())
        late_counts_df = late_df.groupBy("region", bin_start).agg(
            expr("count(DISTINCT event_id) AS late_count")
        )
        return (
            self.feed.read()
            .join(late_counts_df, ["region", "bin_start"], "full")
            .fillna(0)
        )


class AlarmChangeFeed(Feed):
    """Publishes a state change whenever a named alarm fires or clears. A period without samples also clears it."""

    source_table = "metric_points"
    time_column = "ts"
    schema = "alarm string, subject string, changed_at timestamp, new_state string, metric_value double"
    late_schema = f"alarm string, {SCHEMAS['metric_points']}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
        alarms: Mapping[str, Alarm] = STANDARD_ALARMS,
    ):
        if not alarms:
            raise JobError("a feed of alarms needs at least one rule")
        self.alarms = dict(sorted(alarms.items()))
        super().__init__(spark, folder, lateness_seconds, alarms=self.alarms)

    def watches(self) -> Sequence[Column]:
        return [alarm.watch(name) for name, alarm in self.alarms.items()]

    def summarise(self, df: DataFrame) -> DataFrame:
        """Detect alarm state changes. Rules with the same period length and count share a windowed aggregation."""
        window_configs = sorted(
            {(alarm.period_seconds, alarm.periods) for alarm in self.alarms.values()}
        )
        return reduce(
            lambda acc, x: acc.union(x),
            (_detect_state_changes(df, *config) for config in window_configs),
        )


def _detect_state_changes(
    samples_df: DataFrame, period_seconds: int, periods: int
) -> DataFrame:
    """Aggregate samples into tumbling windows, then detect state changes over a sliding window of `periods + 1` periods.

    The state changes exactly when the only non-breaching period in a sliding window is its first or its last.
    """
    matched_df = samples_df.filter(
        f"period_seconds = {period_seconds} AND periods = {periods}"
    )
    group_keys = ("alarm", "dimension_value")
    interval = f"{period_seconds} seconds"
    period_stats_df = matched_df.groupBy(
        *group_keys, "statistic", "threshold", window("ts", interval).alias("period")
    ).agg(
        expr("if(statistic = 'average', avg(metric_value), max(metric_value)) AS level")
    )
    flagged_df = period_stats_df.selectExpr(
        *group_keys,
        "level",
        "level > threshold AS breach",
        "unix_seconds(period.end) AS end",
        "window_time(period) AS ts",
    )
    windows_df = flagged_df.groupBy(
        *group_keys, window("ts", f"{(periods + 1) * period_seconds} seconds", interval)
    ).agg(
        expr("count_if(breach) AS breaches"),
        expr("min(end) FILTER (WHERE breach) AS first_breach"),
        expr("max(end) FILTER (WHERE breach) AS last_breach"),
        expr("max(end) AS last_sampled"),
        expr("max_by(level, end) AS last_level"),
    )
    return windows_df.filter(
        f"breaches = {periods} AND last_breach - first_breach = {(periods - 1) * period_seconds}"
    ).selectExpr(
        "alarm",
        "dimension_value AS subject",
        "window.end AS changed_at",
        "if(last_breach = unix_seconds(window.end), 'ALARM', 'OK') AS new_state",
        "if(last_sampled = unix_seconds(window.end), last_level, NULL) AS metric_value",
    )
