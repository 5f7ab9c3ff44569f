"""Connected components, computed on an edge DataFrame or in memory for small graphs within a task."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from fleetmeter.workspace import working_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges (`high`, `low`) with `high > low`.

    Roots have no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    neither changes an edge. They never increase the edge count, and halve the length of a chain each time.
    """
    edges = working_table(edges.select("high", "low"), "edges")
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        parents = edges.groupBy(col("high").alias("child")).agg(
            F.min("low").alias("parent")
        )
        updated_edges = next(steps)(
            edges.select("high", "low"), working_table(parents, "parents")
        )
        edges = working_table(
            updated_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved")),
            "edges",
        )
        unchanged_steps = unchanged_steps + 1 if edges.filter("moved").isEmpty() else 0
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(parents, expr("low = child"), "left")
    return joined.selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(parents, expr("high = child"))
    return joined.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low", "low != parent AS moved"
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to `num_nodes - 1` to the smallest node in their component, given edges (`left`, `right`)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
