"""Helpers for building small inputs and comparing results."""

import csv
import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmeter.sources.tables import SCHEMAS, table_path


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def pairs(*entries: tuple[str | None, str | None]) -> list[dict]:
    return [{"key": key, "value": value} for key, value in entries]


def arrow_table(schema: str, records: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table using a known table name or a DDL schema. Fields missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(
    spark: SparkSession, schema: str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, records))


def write_parquet(path: Path, schema: str, records: Iterable[Mapping | tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, records), path)
    return str(path)


def write_files(output_dir: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def read_csv_folder(input_dir: Path) -> list[list[str]]:
    """Return the header followed by the records of all CSV part files, in filename order."""
    parts = []
    for path in sorted(input_dir.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as part:
            parts.append(list(csv.reader(part)))
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        if os.path.exists(path := table_path(input_dir, table)):
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = (
        table.column(name).to_pylist() for name in columns or table.column_names
    )
    normalized_columns = (
        [
            item.replace(tzinfo=UTC) if isinstance(item, datetime) else item
            for item in column
        ]
        for column in column_values
    )
    return sorted(zip(*normalized_columns), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order. Doubles use a tolerance, as summation order can vary."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        unexpected = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}\nsurplus: {list(unexpected)[:3]}\nmissing: {list(missing)[:3]}"
        )


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _rows_match(left: tuple, right: tuple) -> bool:
    return all(
        type(a) is type(b)
        and (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
