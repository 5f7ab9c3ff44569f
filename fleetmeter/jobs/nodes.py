"""Jobs that report pod placement and sync cache-group labels for cluster nodes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.plans import cache_labels, placement
from fleetmeter.sinks.output import Output
from fleetmeter.sinks.stored_table import StoredTable, hash_bucket
from fleetmeter.sources.tables import read_table
from fleetmeter.workspace import checkpoint, run_concurrently


def report_pod_placement(
    spark: SparkSession,
    nodes: str,
    output: str,
    name_contains: str = placement.BENCHMARK_POD_NAME,
) -> DataFrame:
    """Write the cores assigned to each benchmark pod, and report workers that could not be inspected."""
    node_dumps = read_table(spark, nodes, "node_dumps")
    writer = Output(output)
    pods, _ = run_concurrently(
        spark,
        partial(
            writer.table,
            "pod_placement",
            placement.pod_placement(node_dumps, name_contains),
        ),
        partial(
            writer.notices,
            "uninspected_nodes",
            placement.find_uninspected_workers(node_dumps),
            "worker not inspected",
        ),
    )
    return pods


def open_label_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the label table, which has one row per node and label key."""
    schema = "node_name string, key string, value string"
    return StoredTable(
        spark, Output(output).path("labels"), schema, hash_bucket("node_name")
    )


def sync_cache_labels(spark: SparkSession, nodes: str, output: str) -> DataFrame:
    """Reconcile the cache-group labels in the label table with each node's L3 caches.

    New nodes are first inserted with the labels found during inspection. Only incorrect labels
    are updated, so the job is idempotent.
    """
    node_dumps = read_table(spark, nodes, "node_dumps")
    table = open_label_table(spark, output)
    groups = checkpoint(cache_labels.cache_groups(node_dumps))
    fallback_nodes = groups.filter("detected_groups != cache_groups").select(
        "node_name", "detected_groups"
    )
    warning = (
        f"implausible number of cache groups, assuming {cache_labels.FALLBACK_GROUPS}"
    )
    run_concurrently(
        spark,
        partial(
            table.insert,
            cache_labels.explode_labels(
                node_dumps.join(table.read(), "node_name", "left_anti")
            ),
        ),
        partial(Output(output).notices, "fallback_nodes", fallback_nodes, warning),
    )
    changes = checkpoint(cache_labels.compute_label_changes(table.read(), groups))
    table.merge(changes, cache_labels.apply_changes)
    return cache_labels.summarize_sync(groups, changes, table.read())
