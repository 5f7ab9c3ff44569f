"""Helpers for running NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from time import monotonic
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmeter.executors import ship_package

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

DEFAULT_CHUNK_BYTES = 2**22
DEFAULT_CHUNK_ROWS = 2**16

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Release unused memory to the OS after work that takes at least this long, since Spark keeps idle workers alive.
_MEMORY_RELEASE_SECONDS = 0.2


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It may yield any number of column mappings matching `schema`."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str,
    sized_by: str = "text",
    **limits: int,
) -> DataFrame:
    """Split each partition with `iter_chunks` and apply `func` to every chunk."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, sized_by, **limits)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group's key and batches. It may yield any number of column mappings matching `schema`."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            func(tuple(scalar.as_py() for scalar in key), batches), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.ChunkedArray], Columns],
    schema: str,
    **limits: int,
) -> Callable[[Column], Column]:
    """Create a UDF that maps text to a `schema` struct, one chunk at a time. Other columns stay in the JVM."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            iter(pa.table({"text": texts}).to_batches()), "text", **limits
        )
        results = _to_record_batches(
            (func(chunk["text"]) for chunk in chunks), arrow_schema
        )
        return pa.chunked_array(
            map(pa.RecordBatch.to_struct_array, results), pa.struct(arrow_schema)
        ).combine_chunks()

    return make_arrow_udf(spark, process_batch, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that processes one Arrow batch of values at a time."""
    _prepare_session(spark)
    return arrow_udf(func, return_type)


def iter_chunks(
    batches: Batches,
    sized_by: str,
    size: int = DEFAULT_CHUNK_BYTES,
    rows: int = DEFAULT_CHUNK_ROWS,
) -> Iterator[pa.Table]:
    """Regroup batches into tables of at most `rows` rows, each ending once its `sized_by` column reaches `size` bytes."""
    buffer, remaining_bytes = [], size
    for batch in batches:
        lengths = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        cumulative_bytes = np.concatenate(
            [[0], np.maximum(lengths, -(-size // rows)).cumsum()]
        )
        start = 0
        while (
            stop := int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + remaining_bytes
                )
            )
        ) <= batch.num_rows:
            yield pa.Table.from_batches([*buffer, batch[start:stop]])
            buffer, remaining_bytes, start = [], size, stop
        if start < batch.num_rows:
            buffer.append(batch[start:])
            remaining_bytes -= cumulative_bytes[-1] - cumulative_bytes[start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_record_batches(results: Iterable[Columns], arrow_schema: pa.Schema) -> Batches:
    # Arrow's default allocator retains freed memory. The system allocator lets NumPy reuse it.
    pa.set_memory_pool(pa.system_memory_pool())
    start_time = monotonic()
    for columns in results:
        yield from pa.table(columns, schema=arrow_schema).to_batches()
    if monotonic() - start_time >= _MEMORY_RELEASE_SECONDS:
        pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    # Cap Arrow batches at the chunk size unless the user set a limit. The JVM and Python each hold one off-heap.
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, DEFAULT_CHUNK_BYTES)
    ship_package(spark)
