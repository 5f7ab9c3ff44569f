"""Helpers for materializing results in the cluster's shared working directory so that they survive executor loss."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
# Parquet options for rows of many kilobytes. By default, a page holds 100 such rows and a reader loads thousands per batch.
LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": 2**20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors: the session's checkpoint directory, or else one under its warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or checkpoint_dir
        or f"{spark.conf.get(WAREHOUSE_SETTING)}/checkpoints"
    )
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{shared_root(spark)}/fleetmeter/{purpose}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it can be reused without recomputation."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def working_table(frame: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Write a DataFrame as Parquet under the shared root with the given writer options, and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner accurate size statistics.
    """
    path = run_folder(frame.sparkSession, purpose)
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedResult:
    """A checkpointed DataFrame with its row count and aggregate statistics."""

    frame: DataFrame
    rows: int
    measures: Mapping[str, Any]


def materialize(frame: DataFrame, **measures: Column) -> MaterializedResult:
    """Checkpoint a DataFrame and compute its row count and the aggregates in `measures`."""
    checkpointed_df = checkpoint(frame)
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    stats = (
        checkpointed_df.agg(expr("count(*) AS rows"), *agg_exprs).collect()[0].asDict()
    )
    return MaterializedResult(checkpointed_df, stats.pop("rows"), stats)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
