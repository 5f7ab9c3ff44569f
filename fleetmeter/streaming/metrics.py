"""Streams over monitoring samples."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date

from fleetmeter.functions.periods import (
    DAY_SECONDS,
    HALF_HOUR_SECONDS,
    to_period_index,
    period_start_time,
)
from fleetmeter.plans import idleness, peaks
from fleetmeter.plans.alarms import HIGH_MEMORY_ALARM, Alarm
from fleetmeter.plans.idleness import IdleRule
from fleetmeter.sinks.stored_table import BatchId
from fleetmeter.streaming.base import ResumableStream


class DailyPeakStream(ResumableStream):
    """Incrementally maintains the daily peak per instance and metric, so exports do not need to scan raw samples."""

    source_table = "metric_points"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "instance_id string, namespace string, metric_name string, day date, peak double, peak_at timestamp"
        self.peaks = self._table("peaks", schema, unix_date("day"))

    def prepare(self, df: DataFrame) -> DataFrame:
        return peaks.to_peak_candidates(df)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.peaks.accumulate(batch_df, peaks.daily_peaks, batch_id)

    def result(self) -> DataFrame:
        return self.peaks.read()


class IdleWindowStream(ResumableStream):
    """Maintains the sliding windows in which an instance was idle. A late spike retracts the windows containing it."""

    source_table = "metric_points"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: IdleRule = IdleRule(),
        partition_seconds: int = DAY_SECONDS,
    ):
        super().__init__(spark, folder, rule=rule, partition_seconds=partition_seconds)
        self.rule = rule
        self._reach = math.ceil(rule.slots * HALF_HOUR_SECONDS / partition_seconds)
        self._window_partition = to_period_index(col("window_start"), partition_seconds)
        self.half_hours = self._table(
            "half_hours",
            "instance_id string, slot bigint, samples bigint, max_cpu_pct double",
            to_period_index(
                period_start_time(col("slot"), HALF_HOUR_SECONDS), partition_seconds
            ),
        )
        self.windows = self._table(
            "windows",
            "instance_id string, window_start timestamp, samples bigint, max_cpu_pct double",
            self._window_partition,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return idleness.to_half_hour_usage(df)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.half_hours.accumulate(batch_df, idleness.half_hour_usage, batch_id)
        # Windows span partition boundaries: a sample affects windows that start in earlier partitions,
        # and recomputing those windows requires samples from the partitions that follow them.
        offsets = range(self._reach + 1)
        stale_partitions = {
            partition - offset
            for partition in self.half_hours.ahead_of(self.windows)
            for offset in offsets
        }
        usage_df = self.half_hours.read(
            {partition + offset for partition in stale_partitions for offset in offsets}
        )
        windows_df = self.rule.idle_windows(usage_df).filter(
            self._window_partition.isin(stale_partitions)
        )
        self.windows.replace(stale_partitions, windows_df, self.half_hours.as_batch())

    def result(self) -> DataFrame:
        return self.windows.read()


class AlarmEpisodeStream(ResumableStream):
    """Maintains one row per interval in which an alarm was active. Late samples may merge, split or remove episodes."""

    source_table = "metric_points"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        alarm: Alarm = HIGH_MEMORY_ALARM,
        partition_seconds: int = DAY_SECONDS,
    ):
        super().__init__(
            spark, folder, alarm=alarm, partition_seconds=partition_seconds
        )
        self.alarm = alarm
        self.partition_seconds = partition_seconds
        key_ddl = f"{alarm.metric.key} string"
        self.periods = self._table(
            "periods",
            f"{key_ddl}, period bigint, samples bigint, total double, highest double",
            self._partition_of(col("period")),
        )
        self._final_partition = self._partition_of(expr("array_max(spans.last)"))
        self.episodes = self._table(
            "episodes",
            f"""{key_ddl}, alarm_at timestamp, last_breach_end timestamp, periods bigint, worst_{alarm.statistic} double,
                spans array<struct<first: bigint, last: bigint, worst: double>>""",
            self._final_partition,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return self.alarm.sample_totals(df)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        alarm = self.alarm
        self.periods.accumulate(batch_df, alarm.period_totals, batch_id)
        if not (updated_partitions := self.periods.ahead_of(self.episodes)):
            return
        # An episode can only change if it ends adjacent to an updated partition, or later. Those episodes are
        # recomputed from the stored periods, with a lookback for breach runs previously too short to be episodes.
        # Any history before the lookback comes from the episodes' stored spans, however far back it goes.
        first_stale = min(updated_partitions) - self._partitions_for(1)
        lookback_start = first_stale - self._partitions_for(alarm.periods)
        stale_partitions = {
            partition
            for partition in self.episodes.partitions()
            if partition >= first_stale
        }
        recent_df = self.periods.read(
            {
                partition
                for partition in self.periods.partitions()
                if partition >= lookback_start
            }
        )

        span_partition = self._partition_of(col("first"))
        stored_spans_df = self.episodes.read(stale_partitions).selectExpr(
            alarm.metric.key, "inline(spans)"
        )
        spans_df = alarm.breach_spans(recent_df).unionByName(
            stored_spans_df.filter(span_partition < lookback_start)
        )
        episodes_df = alarm.episodes(spans_df, span_partition)
        self.episodes.replace(
            stale_partitions,
            episodes_df.filter(self._final_partition >= first_stale),
            self.periods.as_batch(),
        )

    def result(self) -> DataFrame:
        return self.episodes.read().drop("spans")

    def _partition_of(self, period: Column) -> Column:
        return to_period_index(
            period_start_time(period, self.alarm.period_seconds), self.partition_seconds
        )

    def _partitions_for(self, periods: int) -> int:
        return math.ceil(periods * self.alarm.period_seconds / self.partition_seconds)
