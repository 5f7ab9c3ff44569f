"""Queries for clock frequency and power states during stepped load tests."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.plans import telemetry
from fleetmeter.queries import ARRIVAL_CUTOFFS
from fleetmeter.sources.tables import load, table_path
from fleetmeter.streaming.telemetry import DashboardStream, MetricPublishStream
from fleetmeter.workspace import run_folder


def telemetry_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each probe sample in the telemetry stream as seven named metrics."""
    stream = MetricPublishStream(spark, run_folder(spark, "probe-metrics"))
    return stream.catch_up(table_path(data_dir, "telemetry_lines"), ARRIVAL_CUTOFFS)


def telemetry_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the dashboard's 30-second and one-second averages from the telemetry stream."""
    stream = DashboardStream(spark, run_folder(spark, "probe-dashboard"))
    return stream.catch_up(table_path(data_dir, "telemetry_lines"), ARRIVAL_CUTOFFS)


def load_step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile load, clock frequency and deep sleep per instance type at each of the ten load steps."""
    samples_df = telemetry.parse_samples(_load_telemetry_lines(spark, data_dir))
    return telemetry.profile_load_steps(
        samples_df, load(spark, data_dir, "ec2_instances")
    )


def frequency_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tested instance's clock frequency at idle and full load by linear regression on its samples."""
    return telemetry.fit_frequency_by_load(
        telemetry.parse_samples(_load_telemetry_lines(spark, data_dir))
    )


def _load_telemetry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "telemetry_lines")
