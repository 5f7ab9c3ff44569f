"""Readers for the two file formats that map Azure VM sizes to vCPU counts."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.sources.tables import (
    SCHEMAS,
    empty_frame,
    is_landed_table,
    read_table,
    source_must_exist,
)

_SKU_SCHEMA = "name string, capabilities array<struct<name: string, value: string>>"


def read_size_entries(
    spark: SparkSession, sku_list_path: str | None, size_map_path: str | None
) -> DataFrame:
    """Read Azure's JSON SKU list and a manually maintained `size,vcpus` CSV as one `azure_sizes` table.

    Both paths are optional, and each may point to a single file or to the landed table.
    """
    entries = empty_frame(spark, SCHEMAS["azure_sizes"])
    for origin, source in (("sku", sku_list_path), ("map", size_map_path)):
        if source:
            entries = entries.unionByName(
                _read_size_source(spark, source, origin), allowMissingColumns=True
            )
    return entries


def _read_size_source(spark: SparkSession, source: str, origin: str) -> DataFrame:
    if is_landed_table(source):
        return read_table(spark, source, "azure_sizes").filter(f"origin = '{origin}'")
    with source_must_exist(source, "size data"):
        if origin == "sku":
            skus = spark.read.json(source, _SKU_SCHEMA, multiLine=True, mode="FAILFAST")
            entries = skus.withColumnRenamed("name", "size_name")
        else:
            entries = spark.read.csv(
                source, "size_name string, map_vcpus string", escape='"'
            )
    # The splits of a single file are scanned in order, so row IDs preserve the file's row order.
    return entries.selectExpr(
        "monotonically_increasing_id() AS entry_no", f"'{origin}' AS origin", "*"
    )
