"""Deduplicated storage for datapoints from any number of overlapping requests.

A series is identified by its namespace, metric and full set of dimensions. For each series and period, all
statistics come from the highest-numbered download. Within a download, each statistic comes from the most recently
saved response. Merges are idempotent and independent of ingestion order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode_outer,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetmeter.functions.periods import DAY_SECONDS, to_period_index
from fleetmeter.operators.sizing import repartition_by_keys
from fleetmeter.plans.metrics import INSTANCE_DIMENSION
from fleetmeter.sinks.stored_table import DEFAULT_BUCKETS, StoredTable, hash_bucket
from fleetmeter.workspace import materialize

DATAPOINT_KEY = ("namespace", "metric_name", "dimensions", "ts")
DIMENSIONS_TYPE = "array<struct<name: string, value: string>>"

_SCHEMA = f"""
    namespace string, metric_name string, dimensions {DIMENSIONS_TYPE}, ts timestamp, statistic string,
    metric_value double, download int, received_at timestamp"""


class MetricStore:
    """A metric store at `folder`, partitioned by day and namespace bucket. Merges rewrite only affected partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._partition = to_period_index(
            col("ts"), DAY_SECONDS
        ) * DEFAULT_BUCKETS + hash_bucket("namespace")
        self.table = StoredTable(spark, folder, _SCHEMA, self._partition)

    def merge(self, datapoints_df: DataFrame, download: int) -> None:
        """Upsert rows from `read_datapoints`, comparing them only with stored rows in the same time range."""
        incoming_df = datapoints_df.withColumn("download", lit(download).cast("int"))
        ts_micros = unix_micros("ts")
        batch = materialize(
            incoming_df,
            partitions=collect_set(self._partition),
            first=F.min(ts_micros),
            last=F.max(ts_micros),
        )
        if not batch.rows and self.table.version.number:
            return
        stored_df = self.table.read(batch.measures["partitions"])
        time_range = (
            timestamp_micros(lit(batch.measures[bound]).cast("long"))
            for bound in ("first", "last")
        )
        in_time_range = col("ts").between(*time_range)
        overlap_df = stored_df.filter(in_time_range)
        combined_df = repartition_by_keys(
            overlap_df.unionByName(batch.frame),
            *DATAPOINT_KEY,
            rows=overlap_df.count() + batch.rows,
        )
        deduplicated_df = _keep_latest_download(combined_df)
        # Repartition because the writer sorts all rows in a task, and one input split can hold millions of rows.
        unchanged_df = repartition_by_keys(
            stored_df.filter(~in_time_range), *DATAPOINT_KEY
        )
        self.table.replace(
            batch.measures["partitions"], deduplicated_df.unionByName(unchanged_df)
        )

    def points(self) -> DataFrame:
        """Return all statistics in the metric points schema used by alarms and other analyses."""
        return to_metric_points(self.table.read())

    def datapoints(
        self, statistics: Sequence[str] = ("Average", "Maximum")
    ) -> DataFrame:
        """Pivot `statistics` into one row per series and period, extracting `instance_id` from the dimensions."""
        agg_exprs = (
            F.max(when(col("statistic") == name, col("metric_value"))).alias(
                name.lower()
            )
            for name in dict.fromkeys(statistics)
        )
        stored_df = repartition_by_keys(self.table.read(), *DATAPOINT_KEY)
        pivoted_df = stored_df.groupBy(*DATAPOINT_KEY, "download").agg(
            struct(*agg_exprs).alias("values")
        )
        return pivoted_df.selectExpr(
            "namespace",
            "metric_name",
            "array_join(sort_array(transform(dimensions, one -> one.name || '=' || one.value)), ',') AS dimensions",
            "ts AS period_start",
            f"get(filter(dimensions, one -> one.name = '{INSTANCE_DIMENSION}'), 0).value AS instance_id",
            "download",
            "values.*",
        )


def deduplicate_datapoints(datapoints_df: DataFrame) -> DataFrame:
    """Keep the most recently received row per series, period and statistic, breaking ties by highest value."""
    window = Window.partitionBy(*DATAPOINT_KEY, "statistic").orderBy(
        desc("received_at"), desc("metric_value")
    )
    return (
        datapoints_df.withColumn("age", row_number().over(window))
        .filter("age = 1")
        .drop("age")
    )


def to_metric_points(datapoints_df: DataFrame) -> DataFrame:
    """Explode datapoints into one row per dimension, with the `metric_points` columns plus `statistic`."""
    exploded_df = datapoints_df.withColumn("dimension", explode_outer("dimensions"))
    return exploded_df.selectExpr(
        "dimension.value AS dimension_value",
        "dimension.name AS dimension_name",
        *("namespace", "metric_name", "ts", "metric_value", "received_at", "statistic"),
    )


def _keep_latest_download(datapoints_df: DataFrame) -> DataFrame:
    with_max_download_df = datapoints_df.withColumn(
        "highest", F.max("download").over(Window.partitionBy(*DATAPOINT_KEY))
    )
    return deduplicate_datapoints(
        with_max_download_df.filter("download = highest").drop("highest")
    )
