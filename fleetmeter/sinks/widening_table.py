"""A Parquet table with schema evolution: column types are widened to fit incoming deliveries.

Existing files keep the types they were written with, and Spark widens their values on read. A delivery therefore
writes only its own rows, even when it changes the schema.
"""

import json
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fleetmeter.filesystem import FileSystem
from fleetmeter.sinks.appended_table import AppendOnlyTable
from fleetmeter.sources.layouts import TypeConflict, FileSchemas, widen_type


class SchemaEvolvingTable:
    """A table at `folder`, partitioned by the string columns in `partition_by`.

    Consumers expect `reader_schema`, so its columns may only evolve to types that they can still read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str],
        reader_schema: str,
    ):
        self.spark, self.folder = spark, folder
        self._partitions = StructType(
            [StructField(name, StringType()) for name in partition_by]
        )
        self._expected = {
            field.name.lower(): field.dataType
            for field in StructType.fromDDL(reader_schema)
        }
        self._files = FileSystem(spark)

    @property
    def schema(self) -> StructType:
        if not (file_names := self._schema_files()):
            return self._partitions
        return StructType.fromJson(
            json.loads(
                self._files.read_text(f"{self.folder}/_schemas/{max(file_names)}")
            )
        )

    def add(self, delivery: str) -> DataFrame | None:
        """Idempotently load the files at the `delivery` path.

        If any file is incompatible, leave the table unchanged and return each such file with its conflicting
        column and types.
        """
        if self._files.exists(f"{self.folder}/batch={self.batch_of(delivery)}"):
            return None
        schema, conflicts_df = FileSchemas.find(self.spark, delivery).fit(
            self.schema, self._unreadable
        )
        if conflicts_df is not None:
            return conflicts_df
        # Commit the schema first: a wider schema is harmless if the data write fails.
        if schema != self.schema:
            self._files.publish_text(
                f"{self.folder}/_schemas/{len(self._schema_files()):010d}.json",
                schema.json(),
            )
        df = (
            self.spark.read.schema(schema)
            .parquet(delivery)
            .select([f"`{name}`" for name in schema.names])
        )
        partition_cols = self._partitions.names
        self._batches().append(
            df.hint("rebalance", *partition_cols),
            self.batch_of(delivery),
            partition_cols,
        )
        return None

    def read(self) -> DataFrame:
        """Read all rows with the current schema, plus a `batch` column identifying their delivery."""
        self._files.make_folder(self.folder)
        schema_with_batch = StructType(
            [*self.schema, StructField("batch", StringType())]
        )
        return self.spark.read.schema(schema_with_batch).parquet(self.folder)

    def batch_of(self, delivery: str) -> str:
        """Derive a delivery's batch ID from a hash of its fully qualified path."""
        return f"delivery-{sha256(self._files.qualified(delivery).encode()).hexdigest()[:16]}"

    def _batches(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.folder, self.schema.toDDL())

    def _unreadable(self, schema: StructType) -> list[TypeConflict]:
        expected = (
            (field, self._expected.get(field.name.lower(), field.dataType))
            for field in schema
        )
        return [
            TypeConflict(
                field.name, expected_type.simpleString(), field.dataType.simpleString()
            )
            for field, expected_type in expected
            if expected_type != field.dataType
            and widen_type(expected_type, field.dataType) != (expected_type, [])
        ]

    def _schema_files(self) -> list[str]:
        return [
            name
            for name in self._files.names(f"{self.folder}/_schemas")
            if name.endswith(".json")
        ]
