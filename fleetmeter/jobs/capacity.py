"""Reports on launches and reservations that failed due to insufficient capacity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.plans.capacity import (
    TRACKED_FAMILIES,
    failed_reservations,
    launch_failures,
    shortage_episodes,
)
from fleetmeter.sinks.output import Output
from fleetmeter.sources.aws_replies import read_api_logs
from fleetmeter.sources.documents import read_documents
from fleetmeter.workspace import checkpoint


def report_launch_failures(
    spark: SparkSession,
    logs: str,
    output: str,
    families: Sequence[str] = TRACKED_FAMILIES,
) -> DataFrame:
    """Write the launches that failed due to insufficient capacity for the tracked instance families."""
    failures_df = launch_failures(read_api_logs(spark, logs), families)
    Output(output).csv("launch_failures", failures_df)
    return failures_df


def report_failed_reservations(
    spark: SparkSession,
    source: str,
    output: str,
    families: Sequence[str] = TRACKED_FAMILIES,
) -> DataFrame:
    """Write the failed capacity reservations for the tracked instance families."""
    failures_df = checkpoint(
        failed_reservations(
            read_documents(spark, source, "capacity_reservation"), families
        )
    )
    Output(output).csv("failed_reservations", failures_df)
    return failures_df


def report_shortage_episodes(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Write capacity shortages by instance type and zone: first failure, affected accounts and next successful launch."""
    return Output(output).table(
        "shortage_episodes", shortage_episodes(read_api_logs(spark, logs))
    )
