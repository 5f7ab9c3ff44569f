"""An append-only Parquet table written in complete batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmeter.filesystem import FileSystem


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of immutable batches, each written to a staging subfolder and committed by renaming it."""

    spark: SparkSession
    folder: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def has(self, batch_id: str) -> bool:
        return FileSystem(self.spark).exists(f"{self.folder}/batch={batch_id}")

    def append(
        self, df: DataFrame, batch_id: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df` as a batch, skipping the write if `batch_id` already exists."""
        if not self.has(batch_id):
            staging_path = f"{self.folder}/_draft-{uuid4().hex}"
            df.write.parquet(staging_path, partitionBy=list(partition_by))
            FileSystem(self.spark).move(staging_path, f"{self.folder}/batch={batch_id}")

    def extend(self, df: DataFrame) -> None:
        """Append `df` with the next sequential batch ID, unless it is empty."""
        if not df.isEmpty():
            self.append(df, str(self.batch_count() + 1))

    def batch_count(self) -> int:
        return sum(
            name.startswith("batch=")
            for name in FileSystem(self.spark).names(self.folder)
        )

    def read(self) -> DataFrame:
        FileSystem(self.spark).make_folder(self.folder)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(self.columns)
        )
