"""Streams over the CPU probe's output. All are append-only, so a batch's cost depends only on its own size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from fleetmeter.functions.periods import utc_date
from fleetmeter.operators.sizing import compute_task_count
from fleetmeter.plans import telemetry
from fleetmeter.sinks.appended_table import AppendOnlyTable
from fleetmeter.sinks.stored_table import BatchId
from fleetmeter.sources.tables import SCHEMAS
from fleetmeter.streaming.base import ResumableStream


class ProbeTextStream(ResumableStream):
    """Appends lines from the probe's text files to the table at `target_path` and quarantines incomplete ones."""

    def __init__(self, spark: SparkSession, folder: str, target_path: str):
        super().__init__(spark, folder)
        self.lines = AppendOnlyTable(spark, target_path, SCHEMAS["telemetry_lines"])
        self.unreadable = AppendOnlyTable(
            spark, f"{folder}/unreadable", "saved_as string, value string"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        metadata_exprs = (
            "_metadata.file_path AS saved_as",
            "_metadata.file_modification_time AS received_at",
        )
        return telemetry.parse_probe_text(df.selectExpr("value", *metadata_exprs))

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.lines.append(
            batch_df.filter("complete").drop("value", "saved_as", "complete"),
            str(batch_id),
        )
        self.unreadable.append(
            batch_df.filter("NOT complete").select("saved_as", "value"), str(batch_id)
        )

    def result(self) -> DataFrame:
        return self.lines.read()


class ProbeTailStream(ResumableStream):
    """Tails probe files and appends fully written lines, with their file and byte offset, to the table at `target_path`."""

    def __init__(self, spark: SparkSession, folder: str, target_path: str):
        super().__init__(spark, folder)
        position_ddl = "saved_as string, byte_offset bigint"
        self.lines = AppendOnlyTable(
            spark, target_path, f"{SCHEMAS['telemetry_lines']}, {position_ddl}"
        )
        self.unreadable = AppendOnlyTable(
            spark, f"{folder}/unreadable", f"{position_ddl}, value string"
        )
        self.lost = AppendOnlyTable(
            spark, f"{folder}/lost", f"{position_ddl}, lost_bytes bigint"
        )

    def follow(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Ingest rows from `tail_lines` every `trigger_interval`, or all currently available rows if none is given."""
        # Without an interval, this source runs a single batch, which after a failure only replays the uncommitted one.
        if self._last_batch("offsets") > self._last_batch("commits"):
            self.start(lines_df).awaitTermination()
        self.start(lines_df, trigger_interval).awaitTermination()
        return self.result()

    def prepare(self, df: DataFrame) -> DataFrame:
        return telemetry.parse_probe_text(
            df.withColumnRenamed("saved_at", "received_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write the batch. `lines` is written last, so a batch found there is complete and no longer needs its source files."""
        batch_name = f"tail-{batch_id.number}"
        if self.lines.has(batch_name):
            return
        batch_df.persist()
        try:
            error_tables = {
                "lost_bytes > 0": self.lost,
                "lost_bytes = 0 AND NOT complete": self.unreadable,
            }
            counts = batch_df.select(
                *(count_if(expr(predicate)) for predicate in error_tables)
            ).first()
            for (predicate, table), count in zip(error_tables.items(), counts):
                if count:
                    table.append(
                        batch_df.filter(predicate).select(table.columns), batch_name
                    )
            self.lines.append(
                batch_df.filter("complete").select(self.lines.columns), batch_name
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.lines.read()


class MetricPublishStream(ResumableStream):
    """Unpivots each probe sample into seven named metrics and appends them to a Parquet table partitioned by day."""

    source_table = "telemetry_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "instance_id string, ts timestamp, metric_name string, metric_value double, unit string"
        self.metrics = AppendOnlyTable(spark, f"{folder}/metrics", schema)

    def prepare(self, df: DataFrame) -> DataFrame:
        return telemetry.parse_samples(df).select(
            "instance_id", "ts", *telemetry.METRICS
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # Range partitioning by day produces few, evenly sized files, and the shuffle is cheapest before the unpivot.
        # The writer sorts all seven rows per sample, so the task count is based on the unpivoted row count.
        day = utc_date(col("ts"))
        num_tasks = compute_task_count(
            self.spark, batch_df.count() * len(telemetry.METRICS)
        )
        samples_df = batch_df.repartitionByRange(num_tasks, day, "instance_id", "ts")
        self.metrics.append(
            telemetry.unpivot_metrics(samples_df).withColumn("day", day),
            str(batch_id),
            ["day"],
        )

    def result(self) -> DataFrame:
        return self.metrics.read()


class DashboardStream(ResumableStream):
    """Maintains the load-test dashboard's 30-second and one-second averages.

    Each batch appends partial averages with their weights, which are merged per period on read.
    """

    source_table = "telemetry_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics_ddl = ", ".join(f"{metric} double" for metric in telemetry.METRICS)
        schema = f"instance_id string, period_seconds int, period_start timestamp, samples bigint, {metrics_ddl}"
        self.averages = AppendOnlyTable(spark, f"{folder}/averages", schema)

    def prepare(self, df: DataFrame) -> DataFrame:
        return telemetry.to_sample_averages(telemetry.parse_samples(df))

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.averages.append(telemetry.merge_period_averages(batch_df), str(batch_id))

    def result(self) -> DataFrame:
        return telemetry.build_dashboard_series(
            telemetry.merge_period_averages(self.averages.read())
        )
