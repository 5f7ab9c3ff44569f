"""Jobs that run file-source streaming queries and evaluate allowed lateness for the feeds."""

import inspect
import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.errors import JobError, MissingSourceError
from fleetmeter.filesystem import FileSystem
from fleetmeter.plans.alarms import (
    HIGH_MEMORY_ALARM,
    TERMINATING_CAPACITY_ALARM,
    STANDARD_ALARMS,
    Alarm,
    build_alarm,
)
from fleetmeter.plans.lateness import (
    LATENESS_THRESHOLDS,
    error_count_completeness,
    judge_alarm_changes,
    count_verdicts,
)
from fleetmeter.sinks.output import Output
from fleetmeter.sources.tables import BATCH_BYTES, read_table, stream_table
from fleetmeter.streaming.base import ResumableStream
from fleetmeter.streaming.billing import GcpVcpuStream
from fleetmeter.streaming.capacity import CapacityErrorStream
from fleetmeter.streaming.feeds import (
    ALLOWED_LATENESS_SECONDS,
    AlarmChangeFeed,
    CapacityErrorFeed,
)
from fleetmeter.streaming.metrics import (
    AlarmEpisodeStream,
    DailyPeakStream,
    IdleWindowStream,
)
from fleetmeter.streaming.telemetry import DashboardStream, MetricPublishStream

STREAMS = {
    "gcp-vcpus": GcpVcpuStream,
    "capacity-errors": CapacityErrorStream,
    "daily-peaks": DailyPeakStream,
    "idle-windows": IdleWindowStream,
    "memory-alarm": partial(AlarmEpisodeStream, alarm=HIGH_MEMORY_ALARM),
    "capacity-alarm": partial(AlarmEpisodeStream, alarm=TERMINATING_CAPACITY_ALARM),
    "probe-metrics": MetricPublishStream,
    "probe-dashboard": DashboardStream,
}


def run_stream(
    spark: SparkSession,
    name: str,
    source: str,
    output: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    partition_seconds: int | None = None,
    snapshot: bool = False,
) -> DataFrame:
    """Run the named stream on a Parquet directory, at a trigger interval or until all available data is processed."""
    if name not in STREAMS:
        raise JobError(f"no stream is called {name}; choose from {', '.join(STREAMS)}")
    stream_kwargs = (
        {"partition_seconds": partition_seconds} if partition_seconds else {}
    )
    if not stream_kwargs.keys() <= inspect.signature(STREAMS[name]).parameters.keys():
        raise JobError(f"the partitions of {name} have a fixed length")
    result = _run_stream(
        STREAMS[name](spark, output, **stream_kwargs), source, every, batch_bytes
    )
    return Output(output).table("snapshot", result) if snapshot else result


def publish_capacity_errors(
    spark: SparkSession,
    source: str,
    output: str,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append capacity errors per region to a feed as each 30-minute window closes, storing late events separately."""
    return _run_stream(
        CapacityErrorFeed(spark, output, lateness_seconds), source, every, batch_bytes
    )


def publish_alarm_changes(
    spark: SparkSession,
    source: str,
    output: str,
    rules: str | None = None,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append alarm state changes to a feed as each period closes, storing late samples separately."""
    alarms = _read_alarm_rules(spark, rules) if rules else STANDARD_ALARMS
    return _run_stream(
        AlarmChangeFeed(spark, output, lateness_seconds, alarms),
        source,
        every,
        batch_bytes,
    )


def review_capacity_lateness(
    spark: SparkSession,
    source: str,
    output: str,
    lateness_choices: Sequence[int] = LATENESS_THRESHOLDS,
) -> DataFrame:
    """Write the number of capacity errors the feed would have excluded as late, per region and lateness threshold."""
    completeness = error_count_completeness(
        read_table(spark, source, "api_logs"), lateness_choices
    )
    return Output(output).table("capacity_lateness", completeness)


def review_alarm_lateness(
    spark: SparkSession,
    source: str,
    output: str,
    rules: str | None = None,
    lateness_choices: Sequence[int] = LATENESS_THRESHOLDS,
) -> DataFrame:
    """Write, per lateness threshold, which alarm state changes the complete data confirms and which the feed misses."""
    alarms = _read_alarm_rules(spark, rules) if rules else STANDARD_ALARMS
    writer = Output(output)
    changes = judge_alarm_changes(
        read_table(spark, source, "metric_points"), alarms, lateness_choices
    )
    classified_changes = writer.table("judged_alarm_changes", changes)
    writer.table("alarm_lateness", count_verdicts(classified_changes))
    return classified_changes


def _run_stream(
    stream: ResumableStream, source: str, every: str | None, batch_bytes: int
) -> DataFrame:
    stream.start(
        stream_table(stream.spark, source, stream.source_table, batch_bytes), every
    ).awaitTermination()
    return stream.result()


def _read_alarm_rules(spark: SparkSession, path: str) -> dict[str, Alarm]:
    """Read alarms from a JSON object that maps each alarm name to its `build_alarm` arguments."""
    fs = FileSystem(spark)
    if not fs.exists(path):
        raise MissingSourceError(f"no alarm rules at {path}")
    try:
        return {
            name: build_alarm(**alarm_kwargs)
            for name, alarm_kwargs in json.loads(fs.read_text(path)).items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise JobError(f"cannot read the alarm rules at {path}: {error}") from error
