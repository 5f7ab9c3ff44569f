"""Jobs that load billing data into tables partitioned by billing period, so exports can prune partitions."""

import logging
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower
from pyspark.sql.types import StructType

from fleetmeter.errors import JobError
from fleetmeter.filesystem import FileSystem
from fleetmeter.functions.choices import map_lookup
from fleetmeter.plans import catalog
from fleetmeter.plans.catalog import PERIOD_COLUMNS
from fleetmeter.sinks.output import Output
from fleetmeter.sinks.widening_table import SchemaEvolvingTable
from fleetmeter.sources.csv_files import open_csv
from fleetmeter.sources.layouts import REJECTED_FILE_SCHEMA, FileSchemas, widen_type
from fleetmeter.sources.tables import SCHEMAS, empty_frame, source_must_exist
from fleetmeter.workspace import checkpoint

log = logging.getLogger(__name__)

_PERIOD_SCHEMA = ", ".join(f"{name} string" for name in PERIOD_COLUMNS)


def load_aws_usage(
    spark: SparkSession, source: str, output: str, table: str
) -> DataFrame:
    """Load AWS line items into an external table partitioned by year and month, and summarize its periods.

    A delivery contains complete billing periods. Their partitions are overwritten or added; all others are unchanged.
    Differing column types are widened when this is lossless, which re-registers the table. If any file is
    incompatible, nothing is loaded and a notice lists each such file with the column and both types.
    """
    writer, fs = Output(output), FileSystem(spark)
    location = fs.qualified(writer.claim(spark, "aws_usage"))
    schema = StructType.fromDDL(_PERIOD_SCHEMA)
    if spark.catalog.tableExists(table):
        schema = _get_registered_schema(spark, table, location)
    elif fs.matches(f"{location}/year=*"):
        schema = _widen_schema(spark, location, schema, writer)
    schema = _widen_schema(spark, source, schema, writer)
    _register_external_table(spark, table, location, schema)
    delivery_df = spark.read.schema(schema).parquet(source)
    if not fs.matches(f"{source}/year=*/month=*"):
        # Input files that span periods would each produce a small file in every partition. Rebalancing
        # produces evenly sized files instead, and splits skewed periods.
        delivery_df = delivery_df.hint("rebalance", *PERIOD_COLUMNS)
    delivery_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        location, "overwrite", list(PERIOD_COLUMNS)
    )
    spark.catalog.recoverPartitions(table)
    return catalog.summarize_billing_periods(spark.table(table))


def merge_usage_deliveries(
    spark: SparkSession, deliveries: Sequence[str], data_dir: str
) -> DataFrame:
    """Add line item deliveries to aws_usage in order, widening column types, and summarize each one's periods.

    If a file's schema cannot be merged by safe widening, its whole delivery is rejected and a notice lists the file.
    """
    writer = Output(data_dir)
    table = SchemaEvolvingTable(
        spark,
        writer.claim(spark, "aws_usage.parquet"),
        PERIOD_COLUMNS,
        SCHEMAS["aws_usage"],
    )
    delivery_names = {
        delivery: delivery.rstrip("/").rpartition("/")[2] for delivery in deliveries
    }
    rejections = [empty_frame(spark, f"{REJECTED_FILE_SCHEMA}, delivery string")]
    rejected_periods = [empty_frame(spark, f"{_PERIOD_SCHEMA}, delivery string")]
    for delivery, name in delivery_names.items():
        if (rejected_files := table.add(delivery)) is not None:
            rejections.append(rejected_files.withColumn("delivery", lit(name)))
            rejected_periods.append(
                _read_rejected_periods(spark, delivery, rejected_files).withColumn(
                    "delivery", lit(name)
                )
            )
    rejections, rejected_periods = (
        reduce(lambda acc, df: acc.unionByName(df), dfs)
        for dfs in (rejections, rejected_periods)
    )
    writer.notices("notices/aws_usage", rejections, "refused")
    delivery_col = map_lookup(
        col("batch"),
        {table.batch_of(delivery): name for delivery, name in delivery_names.items()},
    )
    loaded_summary = catalog.summarize_loaded_periods(
        table.read().withColumn("delivery", delivery_col).dropna(subset="delivery")
    )
    return loaded_summary.unionByName(
        catalog.summarize_rejected_periods(rejected_periods, rejections),
        allowMissingColumns=True,
    )


def merge_legacy_reports(
    spark: SparkSession, source: str, output: str, line_table: str | None = None
) -> DataFrame:
    """Merge legacy CSV reports with differing schemas into one table, and return a profile of its columns."""
    pattern = f"{source.rstrip('/')}/{catalog.PERIOD_PARTITION_GLOB}"
    reports = open_csv(spark, [pattern], line_table, must_match=not line_table)
    if not reports.headers.rows:
        log.warning("no report with a header matches %s; nothing written", pattern)
        return empty_frame(spark, catalog.PROFILE_SCHEMA)
    profile = checkpoint(catalog.profile_columns(reports))
    Output(output).table(
        "aws_legacy",
        catalog.apply_merged_schema(reports, catalog.build_merged_schema(profile)),
        PERIOD_COLUMNS,
    )
    return profile


def _read_rejected_periods(
    spark: SparkSession, delivery: str, rejected_files: DataFrame
) -> DataFrame:
    """Return the period of each readable row in a rejected delivery, or nulls if a period column's type conflicts."""
    df = (
        spark.read.schema(_PERIOD_SCHEMA)
        .option("ignoreCorruptFiles", True)
        .parquet(delivery)
    )
    if rejected_files.filter(lower("column").isin(*PERIOD_COLUMNS)).isEmpty():
        return df.select(*PERIOD_COLUMNS)
    return df.selectExpr(*(f"string(NULL) AS {name}" for name in PERIOD_COLUMNS))


def _widen_schema(
    spark: SparkSession, source: str, schema: StructType, writer: Output
) -> StructType:
    """Widen a schema to cover every source file. Period columns stay strings even when read from partition paths."""
    if (source_schema := _try_merge_schemas(spark, source)) is not None:
        widened_schema, conflicts = widen_type(
            schema,
            StructType(
                [field for field in source_schema if field.name not in PERIOD_COLUMNS]
            ),
        )
        if not conflicts:
            return widened_schema
    widened_schema, rejected_files = FileSchemas.find(spark, source).fit(schema)
    if rejected_files is not None:
        writer.notices("refused_files", rejected_files, "refused")
        raise JobError(
            f"some files at {source} do not fit the table; {writer.path('refused_files')} lists them"
        )
    return widened_schema


def _try_merge_schemas(spark: SparkSession, source: str) -> StructType | None:
    """Return the merged schema of all source files, or None if their column types conflict."""
    try:
        with source_must_exist(source, "line items"):
            return spark.read.parquet(source, mergeSchema=True).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _get_registered_schema(
    spark: SparkSession, table: str, location: str
) -> StructType:
    metadata = dict(
        spark.sql("DESCRIBE EXTENDED IDENTIFIER(:table)", {"table": table})
        .drop("comment")
        .collect()
    )
    if (
        metadata.get("Type") != "EXTERNAL"
        or FileSystem(spark).qualified(metadata["Location"]) != location
    ):
        raise JobError(
            f"the table {table} exists already and is not an external one at {location}"
        )
    return spark.table(table).schema


def _register_external_table(
    spark: SparkSession, table: str, location: str, schema: StructType
) -> None:
    """Create the external table, or update its schema if it already exists."""
    if spark.catalog.tableExists(table):
        existing_types = {
            field.name: field.dataType for field in spark.table(table).schema
        }
        if all(
            existing_types.get(field.name, field.dataType) == field.dataType
            for field in schema
        ):
            if new_fields := [
                field for field in schema if field.name not in existing_types
            ]:
                spark.sql(
                    f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({StructType(new_fields).toDDL()})",
                    {"table": table},
                )
            return
        # Spark cannot change a column's type in a Parquet table. Dropping an external table keeps its data files.
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
    FileSystem(spark).make_folder(location)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(PERIOD_COLUMNS)}) LOCATION :location",
        {"table": table, "location": location},
    )
