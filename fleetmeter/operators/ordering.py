"""Order-dependent calculations within groups that may be too large for a single task.

A window partitioned by key sends each group to one task. To avoid that skew, these operators
range-partition rows evenly by key and sort order, so a large group spans many partitions. Only
per-partition summaries are needed to combine the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fleetmeter.operators.lookup import Lookup
from fleetmeter.workspace import checkpoint


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group. Keys must not be null."""
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    with_ids = ordered.withColumns(
        {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    # Checkpoint so that both uses below see the same partitions and row IDs.
    partitioned = checkpoint(with_ids)
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        expr("count(*) AS _rows"), expr("max(_row) AS _last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (running_count - col("_last")).alias("_shift")
    )
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *df.columns, expr("_row + _shift").alias(output_col)
    )


def add_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the sum of `value_col` over the group's preceding rows. Null keys form a group."""
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = checkpoint(
        range_partitioned.withColumn(
            "_piece", struct(*keys, spark_partition_id().alias("_slice"))
        )
    )
    partition_sums = partitioned.groupBy(*keys, "_piece").agg(
        F.sum(value_col).alias("_sum")
    )
    running_sum = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_piece"))
    offsets = partition_sums.select(
        "_piece", (running_sum - col("_sum")).alias("_base")
    )
    preceding_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = col("_base") + coalesce(F.sum(value_col).over(preceding_window), lit(0))
    return partitioned.join(offsets, "_piece").select(
        *df.columns, total.alias(output_col)
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact `median` of each group with a non-null `value_col`. Even counts average the middle two."""
    value_counts = checkpoint(
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    group_key = struct(*keys).alias("_group")
    group_sizes = value_counts.groupBy(group_key).agg(F.sum("_rows").alias("_size"))
    ranked = add_preceding_sum(
        value_counts, keys, [value_col], "_rows", "_below"
    ).select("*", group_key)
    middle_values = (
        Lookup.measure(group_sizes)
        .attach(ranked, ["_group"])
        .filter("_size BETWEEN 2 * _below AND 2 * (_below + _rows)")
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))


def find_value_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    previous_col: str,
) -> DataFrame:
    """Return rows whose non-null `value_col` differs from the previous row in their group.

    The previous value is added as `previous_col`. Rows that tie on `order_by` must be exact duplicates;
    each set of duplicates yields at most one change.
    """
    # Use the source partition ID as a tiebreaker so that heavily duplicated rows still span several partitions.
    partitioned = (
        df.withColumn("_slice", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_slice")
        .withColumn("_slice", spark_partition_id())
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    with_previous = partitioned.withColumns(
        {
            previous_col: lag(value_col).over(partition_window),
            "_closes": lead(value_col).over(partition_window).isNull(),
        }
    )
    has_changed = col(previous_col) != col(value_col)
    is_boundary = col(previous_col).isNull() | col("_closes")

    # Only a group's first and last rows in each partition are shuffled to a single task. Changes within
    # a partition are already resolved and stay distributed.
    candidates = with_previous.filter(has_changed | is_boundary).withColumn(
        "_apart", when(~is_boundary, col("_slice"))
    )
    boundary_window = Window.partitionBy(*keys, "_apart").orderBy("_slice", "_closes")
    resolved = candidates.withColumn(
        previous_col, coalesce(previous_col, lag(value_col).over(boundary_window))
    )
    return resolved.filter(has_changed).select(*df.columns, previous_col)
