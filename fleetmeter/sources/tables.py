"""Schemas and readers for the landed Parquet tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fleetmeter.errors import MissingSourceError

# Maximum input size per micro-batch, which limits how much is reprocessed after a failure.
BATCH_BYTES = 2**36

_KEY_VALUE_ARRAY_TYPE = "array<struct<key: string, value: string>>"

SCHEMAS = {
    "aws_usage": """
        line_item_id bigint, line_item_usage_account_id string, line_item_usage_start_date timestamp,
        line_item_line_item_type string, line_item_product_code string, line_item_usage_type string,
        line_item_availability_zone string, line_item_resource_id string, product_instance_type string,
        product_vcpu string, line_item_usage_amount double, pricing_purchase_option string,
        delivered_at timestamp, year string, month string""",
    "gcp_billing": f"""
        billing_account_id string, project struct<id: string>, service struct<description: string>,
        sku struct<description: string>, usage_start_time timestamp, location struct<region: string>,
        resource struct<name: string>, usage struct<amount_in_pricing_units: double, pricing_unit: string>,
        system_labels {_KEY_VALUE_ARRAY_TYPE}, export_time timestamp""",
    "export_lines": "file_path string, line_no bigint, line_text string",
    "azure_sizes": """
        entry_no bigint, origin string, size_name string, map_vcpus string,
        capabilities array<struct<name: string, value: string>>""",
    "ec2_instances": f"""
        instance_id string, account_id string, instance_type string, availability_zone string,
        state string, state_reason string, launch_time timestamp,
        cpu_options struct<core_count: int, threads_per_core: int>, tags {_KEY_VALUE_ARRAY_TYPE}""",
    "resource_docs": "doc_id bigint, kind string, body string",
    "metric_points": """
        dimension_value string, dimension_name string, namespace string, metric_name string,
        ts timestamp, metric_value double, received_at timestamp""",
    "api_logs": """
        event_id bigint, event_time timestamp, region string, event_name string, message string,
        received_at timestamp""",
    "telemetry_lines": """
        instance_id string, ts timestamp, line_text string, hogs int, max_cpus int, received_at timestamp""",
    "image_probes": """
        image_id string, region string, region_ord int, state string, architecture string,
        platform string, owner_alias string, image_name string,
        dry_runs array<struct<instance_type: string, exit_code: int, reply: string>>""",
    "node_dumps": f"""
        node_name string, instance_type string, cpu_policy string, labels {_KEY_VALUE_ARRAY_TYPE},
        pods array<struct<pod_name: string, container_id: string>>, cgroup_text string,
        cpu_l3 array<struct<cpu: int, l3_id: int>>""",
    "bench_objects": "object_key string, last_modified timestamp, size_bytes bigint, content string",
}


def is_landed_table(source: str) -> bool:
    """Return whether `source` points to a landed table rather than raw files."""
    return source.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession, source: str, table: str, *extra_fields: str
) -> DataFrame:
    """Read a Parquet file or directory with a known table's schema. Extra fields missing from the data are null.

    Partition directories such as `year=2026/month=01` become columns. The explicit schema keeps them as strings
    and avoids a schema inference job.
    """
    with source_must_exist(source, f"{table} data"):
        return spark.read.schema(", ".join([SCHEMAS[table], *extra_fields])).parquet(
            source
        )


def stream_table(
    spark: SparkSession, source: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a known table's file or directory as a stream, picking up new Parquet files as they arrive."""
    with source_must_exist(source, f"{table} data"):
        return (
            file_stream_reader(spark, batch_bytes)
            .schema(SCHEMAS[table])
            .parquet(source)
        )


def file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Create a stream reader that processes each file once, in place, in micro-batches of whole files."""
    # By default, Spark ignores files last modified more than a week before the newest one.
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_table(spark, table_path(data_dir, table), table)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from query plans."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


@contextmanager
def source_must_exist(source: str, content: str) -> Iterator[None]:
    """Convert Spark's `PATH_NOT_FOUND` error into a `MissingSourceError` with a readable message."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingSourceError(f"no {content} at {source}") from error
        raise
