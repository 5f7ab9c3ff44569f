"""Discover the distinct schemas in a set of Parquet files and merge them into the narrowest compatible schema."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fleetmeter.executors import locate, ship_package
from fleetmeter.sources.saved_files import percent_decode
from fleetmeter.sources.tables import source_must_exist
from fleetmeter.workspace import working_table

REJECTED_FILE_SCHEMA = "file string, column string, table_type string, file_type string"

_NOT_PARQUET = "not Parquet"
# Lossless type promotions that Spark's Parquet reader supports, narrowest first. Timestamps are UTC.
_TYPE_PROMOTIONS = {
    ByteType(): (ShortType(), IntegerType(), LongType(), DoubleType()),
    ShortType(): (IntegerType(), LongType(), DoubleType()),
    IntegerType(): (LongType(), DoubleType()),
    FloatType(): (DoubleType(),),
    TimestampNTZType(): (TimestampType(),),
}
# The decimal type that Spark can read each stored integer type as.
_DECIMAL_EQUIVALENTS = dict.fromkeys(
    (ByteType(), ShortType(), IntegerType()), DecimalType(10)
) | {LongType(): DecimalType(20)}
_MAX_DECIMAL_PRECISION = 38


class TypeConflict(NamedTuple):
    """A column or nested field whose table and file types cannot be widened to a common type."""

    column: str
    table_type: str
    file_type: str


@dataclass(frozen=True)
class FileSchemas:
    """A source's `files`, each with a schema fingerprint in `layout`, and the `schemas` keyed by fingerprint.

    Non-Parquet files have a null fingerprint.
    """

    files: DataFrame
    schemas: dict[str, StructType]
    all_readable: bool

    @classmethod
    def find(cls, spark: SparkSession, source: str) -> Self:
        """Read all file footers on the executors. The driver inspects only one file per distinct schema."""
        with source_must_exist(source, "Parquet files"):
            listing = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
        ship_package(spark)
        paths = listing.select(percent_decode(col("_metadata.file_path")).alias("file"))
        files = working_table(
            paths.mapInArrow(_read_footers, "file string, layout string"), "layouts"
        )
        sample_files = dict(
            files.groupBy("layout")
            .agg(F.min("file").alias("file"))
            .orderBy("file")
            .collect()
        )
        schemas = {
            fingerprint: spark.read.parquet(_escape_glob(file)).schema
            for fingerprint, file in sample_files.items()
            if fingerprint
        }
        return cls(files, schemas, None not in sample_files)

    def fit(
        self,
        schema: StructType,
        validate: Callable[[StructType], list[TypeConflict]] = lambda widened: [],
    ) -> tuple[StructType, DataFrame | None]:
        """Widen `schema` to cover all compatible file schemas.

        Also return any rejected files, each with the conflicting column and both types.
        """
        conflicts = []
        for fingerprint, file_schema in self.schemas.items():
            widened, file_conflicts = widen_type(schema, file_schema)
            file_conflicts = file_conflicts or validate(widened)
            conflicts += [(fingerprint, *conflict) for conflict in file_conflicts]
            schema = schema if file_conflicts else widened
        if self.all_readable and not conflicts:
            return schema, None
        reasons = [*conflicts, (_NOT_PARQUET, None, None, _NOT_PARQUET)]
        reasons_df = self.files.sparkSession.createDataFrame(
            reasons, REJECTED_FILE_SCHEMA
        ).withColumnRenamed("file", "layout")
        return schema, self.files.fillna({"layout": _NOT_PARQUET}).join(
            reasons_df, "layout"
        ).drop("layout")


def widen_type(
    table_type: DataType, file: DataType, column: str = ""
) -> tuple[DataType, list[TypeConflict]]:
    """Return the narrowest lossless common type and any conflicts. Conflicting fields keep the table's type.

    Struct fields are merged by case-insensitive name. A bigint and a double conflict because neither can
    represent all values of the other.
    """
    match table_type, file:
        case (NullType(), known_type) | (known_type, NullType()):
            return known_type, []
        case StructType(), StructType():
            fields = {field.name.lower(): field for field in table_type}
            conflicts = []
            for field in file:
                existing = fields.get(field.name.lower(), field)
                field_path = f"{column}.{existing.name}" if column else existing.name
                field_type, field_conflicts = widen_type(
                    existing.dataType, field.dataType, field_path
                )
                fields[field.name.lower()] = StructField(existing.name, field_type)
                conflicts += field_conflicts
            return StructType(list(fields.values())), conflicts
        case ArrayType(), ArrayType():
            element_type, conflicts = widen_type(
                table_type.elementType, file.elementType, column
            )
            return ArrayType(element_type), conflicts
        case MapType(), MapType():
            key_type, key_conflicts = widen_type(
                table_type.keyType, file.keyType, column
            )
            value_type, value_conflicts = widen_type(
                table_type.valueType, file.valueType, column
            )
            return MapType(key_type, value_type), key_conflicts + value_conflicts
    if common_type := _common_scalar_type(table_type, file):
        return common_type, []
    return table_type, [
        TypeConflict(column, table_type.simpleString(), file.simpleString())
    ]


def _common_scalar_type(left: DataType, right: DataType) -> DataType | None:
    if isinstance(left, StructType) or isinstance(right, StructType):
        return None
    for dtype in (left, *_TYPE_PROMOTIONS.get(left, ())):
        if dtype in (right, *_TYPE_PROMOTIONS.get(right, ())):
            return dtype
    decimals = [_DECIMAL_EQUIVALENTS.get(dtype, dtype) for dtype in (left, right)]
    if not all(isinstance(dtype, DecimalType) for dtype in decimals):
        return None
    scale = max(dtype.scale for dtype in decimals)
    precision = max(dtype.precision - dtype.scale for dtype in decimals) + scale
    return (
        DecimalType(precision, scale) if precision <= _MAX_DECIMAL_PRECISION else None
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "layout",
            pa.array(
                map(_schema_fingerprint, batch["file"].to_pylist()), batch["file"].type
            ),
        )


def _schema_fingerprint(file: str) -> str | None:
    filesystem, path = locate(file)
    try:
        return sha256(
            pq.read_schema(path, filesystem=filesystem).remove_metadata().serialize()
        ).hexdigest()
    except pa.ArrowInvalid:
        return None


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
