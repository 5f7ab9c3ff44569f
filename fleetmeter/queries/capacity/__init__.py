"""Queries on the location and timing of provider capacity shortages."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs import capacity as jobs
from fleetmeter.jobs.streams import review_capacity_lateness
from fleetmeter.plans import capacity
from fleetmeter.plans.failure_model import score_attempts
from fleetmeter.queries import ARRIVAL_CUTOFFS, SNAPSHOT_TIME
from fleetmeter.sources.tables import load, table_path
from fleetmeter.streaming.capacity import CapacityErrorStream
from fleetmeter.workspace import run_folder

SCORING_WINDOW = timedelta(hours=2)


def capacity_launch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report launches of the tracked instance families that failed due to insufficient capacity."""
    return jobs.report_launch_failures(
        spark, table_path(data_dir, "api_logs"), run_folder(spark, "capacity")
    )


def failed_capacity_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failed capacity reservations of the tracked instance families."""
    return jobs.report_failed_reservations(
        spark, table_path(data_dir, "resource_docs"), run_folder(spark, "capacity")
    )


def pending_capacity_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instances stuck in the pending state due to insufficient capacity."""
    return capacity.filter_pending_for_capacity(load(spark, data_dir, "ec2_instances"))


def capacity_health_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's open and upcoming health events for insufficient capacity."""
    return capacity.extract_health_notices(load(spark, data_dir, "resource_docs"))


def capacity_error_rate(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count log rows with a capacity error per 30-minute window over the last hour."""
    return capacity.compute_error_rate(load(spark, data_dir, "api_logs"), run_time)


def capacity_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report capacity errors missing from each region's published counts at 0, 1, 10 or 60 minutes of allowed lateness."""
    return review_capacity_lateness(
        spark, table_path(data_dir, "api_logs"), run_folder(spark, "lateness")
    )


def capacity_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct capacity errors per region and 30-minute window incrementally from the log stream."""
    stream = CapacityErrorStream(spark, run_folder(spark, "capacity-errors"))
    return stream.catch_up(table_path(data_dir, "api_logs"), ARRIVAL_CUTOFFS)


def capacity_shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each period of launch failures per instance type and zone, with its affected accounts and end time."""
    return jobs.report_shortage_episodes(
        spark, table_path(data_dir, "api_logs"), run_folder(spark, "capacity")
    )


def capacity_errors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count capacity errors by region, API call and log source, matching either error code."""
    return capacity.count_errors_by_source(load(spark, data_dir, "api_logs"))


def capacity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity-related launch failure rates by region, zone and instance type."""
    return capacity.compute_failure_rates(_load_launch_attempts(spark, data_dir))


def capacity_fallback_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a fallback zone in the same region for each capacity-constrained instance type and zone."""
    return capacity.find_fallback_zones(_load_launch_attempts(spark, data_dir))


def capacity_fallback_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a fallback family with the same size in the same zone for each capacity-constrained instance type."""
    return capacity.find_fallback_families(_load_launch_attempts(spark, data_dir))


def capacity_failure_model(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score the failure risk of launches in the last two hours using a model trained on all earlier launches."""
    return score_attempts(
        _load_launch_attempts(spark, data_dir), run_time - SCORING_WINDOW
    )


def _load_launch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.launch_attempts(load(spark, data_dir, "api_logs"))
