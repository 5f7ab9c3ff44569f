"""Detect provider capacity shortages from failed launches, reservations and health notices."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from fleetmeter.functions.periods import (
    HALF_HOUR_SECONDS,
    as_utc,
    iso_time,
    period_start,
)
from fleetmeter.functions.text import integer
from fleetmeter.operators.ordering import add_preceding_sum
from fleetmeter.operators.parsing import with_json_object
from fleetmeter.sources.documents import mentioning, parse_documents
from fleetmeter.workspace import checkpoint

# AWS insufficient-capacity codes and the instance families monitored for them.
CAPACITY_ERROR = "InsufficientInstanceCapacity"
GROUP_CAPACITY_ERROR = "InsufficientCapacity"
CAPACITY_NOTICE = "AWS_EC2_INSUFFICIENT_CAPACITY"
TRACKED_FAMILIES = ("m6a", "c6a", "r6a", "m7a", "c7a", "r7a")

PLACEMENT_KEYS = ("region", "availability_zone", "instance_type")

_IS_LAUNCH_EVENT = "event_name = 'RunInstances'"
_LAUNCH_EVENT_SCHEMA = """
    errorCode string, recipientAccountId string,
    requestParameters struct<instanceType: string, availabilityZone: string>"""


def mentions_capacity_error() -> Column:
    return col("message").contains(CAPACITY_ERROR)


def flag_capacity_errors(logs: DataFrame) -> DataFrame:
    """Add a `capacity_error` flag indicating whether the message contains the capacity error code."""
    return logs.withColumn(
        "capacity_error", coalesce(mentions_capacity_error(), lit(False))
    )


def launch_failures(
    logs: DataFrame, families: Sequence[str] = TRACKED_FAMILIES
) -> DataFrame:
    """Return launch events with a capacity error for `families`. Substring matching also catches truncated events."""
    message = col("message")
    mentions_family = reduce(or_, (message.contains(family) for family in families))
    failures = logs.filter(_IS_LAUNCH_EVENT).filter(
        mentions_capacity_error() & mentions_family
    )
    return failures.select("event_id", "event_time", "message")


def failed_reservations(
    documents: DataFrame, families: Sequence[str] = TRACKED_FAMILIES
) -> DataFrame:
    """Return failed capacity reservations for the given instance families."""
    instance_type = col("InstanceType")
    in_family = reduce(
        or_, (instance_type.startswith(f"{family}.") for family in families)
    )
    reservations = parse_documents(
        mentioning(documents, "failed"), "capacity_reservation"
    )
    failed = reservations.filter("State = 'failed'").filter(in_family)
    return failed.select(
        "doc_id",
        instance_type.alias("instance_type"),
        col("AvailabilityZone").alias("availability_zone"),
        integer(col("TotalInstanceCount")).alias("capacity_requested"),
        iso_time(col("StartDate")).alias("start_time"),
        iso_time(col("EndDate")).alias("end_time"),
    )


def filter_pending_for_capacity(instances: DataFrame) -> DataFrame:
    """Return pending instances whose `state_reason` mentions capacity."""
    pending = instances.filter(
        "state = 'pending' AND contains(state_reason, 'capacity')"
    )
    return pending.select("instance_id", "state_reason")


def extract_health_notices(documents: DataFrame) -> DataFrame:
    """Return open or upcoming AWS Health notices of insufficient capacity."""
    events = parse_documents(mentioning(documents, CAPACITY_NOTICE), "health_event")
    active_events = events.filter(
        f"eventTypeCode = '{CAPACITY_NOTICE}' AND statusCode IN ('open', 'upcoming')"
    )
    return active_events.withColumn(
        "start_time", iso_time(col("startTime"))
    ).selectExpr("doc_id", "arn", "region", "statusCode AS status", "start_time")


def capacity_errors(logs: DataFrame) -> DataFrame:
    """Return all log rows containing the capacity error code, each with the start of its 30-minute bin."""
    errors = logs.filter(mentions_capacity_error())
    return errors.select(
        "event_id",
        "region",
        period_start(col("event_time"), HALF_HOUR_SECONDS).alias("bin_start"),
    )


def compute_error_rate(
    logs: DataFrame, run_time: datetime, lookback_minutes: int = 60
) -> DataFrame:
    """Count error rows per 30-minute bin over the lookback window, up to and including `run_time`."""
    end_time = as_utc(run_time)
    recent_logs = logs.filter(
        col("event_time").between(
            end_time - timedelta(minutes=lookback_minutes), end_time
        )
    )
    return (
        capacity_errors(recent_logs)
        .groupBy("bin_start")
        .agg(expr("count(*) AS error_count"))
    )


def count_errors_by_source(logs: DataFrame) -> DataFrame:
    """Count distinct instance and scaling group capacity error events by region, API call and error code."""
    error_codes = (CAPACITY_ERROR, GROUP_CAPACITY_ERROR)
    message = col("message")
    matched_codes = array_compact(
        array(*(when(message.contains(code), code) for code in error_codes))
    )
    errors = logs.select(
        "event_id",
        "event_time",
        "region",
        expr("coalesce(event_name, 'application log') AS source"),
        explode(matched_codes).alias("error_code"),
    )
    return errors.groupBy("region", "source", "error_code").agg(
        expr("count(DISTINCT event_id) AS events"),
        expr("min(event_time) AS first_at"),
        expr("max(event_time) AS last_at"),
    )


def launch_attempts(logs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return deduplicated launch requests with a `failed` flag for capacity errors.

    `extra_exprs` are additional SQL expressions to select, which can reference the parsed `event`.
    """
    events = with_json_object(
        logs.filter(_IS_LAUNCH_EVENT), "event", col("message"), _LAUNCH_EVENT_SCHEMA
    )
    attempts = events.selectExpr(
        "event_id",
        "event_time",
        "region",
        "event.requestParameters.availabilityZone AS availability_zone",
        "event.requestParameters.instanceType AS instance_type",
        f"coalesce(contains(event.errorCode, '{CAPACITY_ERROR}'), false) AS failed",
        *extra_exprs,
    )
    return attempts.filter("instance_type IS NOT NULL").distinct()


def compute_failure_rates(attempts: DataFrame) -> DataFrame:
    """Compute the launch failure rate for each instance type and zone."""
    counts = attempts.groupBy(*PLACEMENT_KEYS).agg(
        expr("count(*) AS attempts"), expr("count_if(failed) AS failures")
    )
    return counts.withColumn("failure_rate", expr("failures / attempts"))


def shortage_episodes(logs: DataFrame) -> DataFrame:
    """Group failures by type and zone into episodes, each ended by the first strictly later success, if any.

    The episode ID is the running count of preceding successes, which groups each success with the failures it ends.
    The count is computed over even range partitions to avoid skew when one type and zone has most of the launches.
    """
    attempts = launch_attempts(
        logs,
        "int(event.errorCode IS NULL) AS success",
        "event.recipientAccountId AS account",
    )
    outcomes = checkpoint(attempts.filter("failed OR success = 1").drop("event_id"))
    with_episode_id = add_preceding_sum(
        outcomes, PLACEMENT_KEYS, ["event_time", "failed"], "success", "episode"
    )
    episodes = with_episode_id.groupBy(*PLACEMENT_KEYS, "episode").agg(
        expr("min(if(failed, event_time, NULL)) AS started_at"),
        expr("max(if(failed, event_time, NULL)) AS last_failure_at"),
        expr("count_if(failed) AS failures"),
        expr("count(DISTINCT if(failed, account, NULL)) AS accounts"),
        expr("min(if(failed, NULL, event_time)) AS recovered_at"),
    )
    wait_seconds = expr(
        "(unix_micros(recovered_at) - unix_micros(started_at)) DIV 1000000"
    )
    return (
        episodes.filter("failures > 0")
        .drop("episode")
        .withColumn("wait_seconds", wait_seconds)
    )


def find_fallback_zones(attempts: DataFrame) -> DataFrame:
    """For each type and zone with failures, find the region's zone with that type's lowest failure rate, if lower."""
    return _find_fallbacks(
        attempts, "region, instance_type", "availability_zone", "fallback_zone"
    )


def find_fallback_families(attempts: DataFrame) -> DataFrame:
    """For each type and zone with failures, find the zone's same-size type with the lowest failure rate, if lower."""
    partition_by = "region, availability_zone, substring_index(instance_type, '.', -1)"
    return _find_fallbacks(attempts, partition_by, "instance_type", "fallback_type")


def _find_fallbacks(
    attempts: DataFrame, partition_by: str, candidate_col: str, output_col: str
) -> DataFrame:
    """Select a fallback per `partition_by` group, ranking by lowest failure rate, then most attempts, then name."""
    rates = compute_failure_rates(attempts.filter("availability_zone IS NOT NULL"))
    best_candidate = expr(
        f"min(struct(failure_rate, -attempts AS rarity, {candidate_col})) OVER (PARTITION BY {partition_by})"
    )
    failing_placements = rates.withColumn("best", best_candidate).filter("failures > 0")
    return failing_placements.withColumn(
        "best", expr("if(best.failure_rate < failure_rate, best, NULL)")
    ).selectExpr(
        *PLACEMENT_KEYS,
        "failure_rate",
        f"best.{candidate_col} AS {output_col}",
        "best.failure_rate AS fallback_rate",
    )
