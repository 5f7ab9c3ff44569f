"""Write datasets to a job's output folder.

Each dataset has a subfolder with a fixed name. A rerun overwrites only datasets previously written by a job.
Anything else in the output folder is left untouched, even if its name matches a dataset.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from fleetmeter.errors import JobError
from fleetmeter.filesystem import FileSystem

log = logging.getLogger(__name__)

MAX_LOGGED_NOTICES = 20

# RFC 4180 quoting, with values written exactly as they are.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Output:
    """Writes named datasets under `folder`."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def claim(self, spark: SparkSession, name: str) -> str:
        """Mark a dataset as job output and return its path. Raise `JobError` if the path exists without a marker."""
        fs = FileSystem(spark)
        marker_path = self.path(f"_datasets/{name}")
        if not fs.exists(marker_path):
            if fs.exists(self.path(name)):
                raise JobError(
                    f"{self.path(name)} was not written by a job and is not replaced; choose another folder"
                )
            fs.make_folder(marker_path)
        return self.path(name)

    def csv(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        header: Mapping[str, str] | None = None,
    ) -> None:
        """Write `df` as CSV. `header` selects columns and maps them to output names.

        With `order_by`, the rows are globally sorted when the part files are read in filename order.
        """
        if order_by:
            df = df.orderBy(*order_by)
        if header:
            df = df.selectExpr(*header).toDF(*header.values())
        self._write(name, df, "csv", **_CSV_OPTIONS)

    def read_csv(
        self, spark: SparkSession, names: Sequence[str], schema: str
    ) -> DataFrame:
        """Read datasets written by `csv`. Empty fields are read as null."""
        paths = [self.path(name) for name in names]
        return spark.read.options(**_CSV_OPTIONS).csv(
            paths, schema, multiLine=True, lineSep="\n", mode="FAILFAST"
        )

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a Parquet table and read it back."""
        self._write(name, df, "parquet", partitionBy=list(partition_by))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def notices(self, name: str, df: DataFrame, message: str) -> int:
        """Write one row per notice to a Parquet table, log up to `MAX_LOGGED_NOTICES`, and return the total count."""
        stored_df = self.table(name, df)
        sample_rows = stored_df.take(MAX_LOGGED_NOTICES)
        count = stored_df.count() if sample_rows else 0
        for notice in sample_rows:
            log.warning("%s: %s", message, ", ".join(map(str, notice)))
        if count:
            log.warning("%s: %d in all, listed in %s", message, count, self.path(name))
        return count

    def _write(self, name: str, df: DataFrame, file_format: str, **options) -> None:
        df.write.save(
            self.claim(df.sparkSession, name), file_format, "overwrite", **options
        )
