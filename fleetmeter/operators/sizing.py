"""Scale shuffle partitions with the row count to keep per-task memory bounded.

By default, Spark shuffles into a fixed number of partitions regardless of row count, and sizes scans and coalesced
partitions by compressed bytes. A metric row takes a few bytes compressed, but hundreds in a sort or hash table.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.fleetmeter.taskRows"
DEFAULT_TASK_ROWS = 500_000


def compute_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for a row count: 1 if the rows fit in one task, otherwise at least one per core."""
    required_tasks = math.ceil(
        rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else 1
    )


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, rows: int | None = None
) -> DataFrame:
    """Repartition by `keys` so that a downstream aggregation, window or join on them needs no further shuffle.

    Triggers a count unless `rows` provides an upper bound. A DataFrame that fits in one task is returned unchanged.
    """
    num_partitions = compute_task_count(
        df.sparkSession, df.count() if rows is None else rows
    )
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df
