"""Read a bucket of benchmark results as rows of the `bench_objects` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, substr

from fleetmeter.filesystem import FileSystem
from fleetmeter.sources.tables import is_landed_table, read_table, source_must_exist


def read_objects(spark: SparkSession, source: str, file_names: str = "*") -> DataFrame:
    """Read the landed objects table, or the files under a directory whose names match a glob pattern.

    A file's object key is its path starting at the directory's name, such as `results/lab/run1/perf.txt`.
    """
    if is_landed_table(source):
        return read_table(spark, source, "bench_objects")
    with source_must_exist(source, "benchmark results"):
        files = spark.read.load(
            source, "binaryFile", recursiveFileLookup=True, pathGlobFilter=file_names
        )
    parent_dir = FileSystem(spark).qualified(source).rstrip("/").rpartition("/")[0]
    return files.select(
        substr("path", lit(len(parent_dir) + 2)).alias("object_key"),
        col("modificationTime").alias("last_modified"),
        col("length").alias("size_bytes"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def read_listing(spark: SparkSession, source: str) -> DataFrame:
    """Read the `object_key` column from the landed objects table, or from text files with one key per line."""
    if is_landed_table(source):
        return read_table(spark, source, "bench_objects").select("object_key")
    with source_must_exist(source, "listing"):
        return spark.read.text(source, recursiveFileLookup=True).toDF("object_key")


def filter_reports_by_name(objects: DataFrame, file_name: str) -> DataFrame:
    """Return the objects that have the given file name and non-null content to parse."""
    return objects.filter(col("object_key").endswith(f"/{file_name}")).filter(
        "content IS NOT NULL"
    )
