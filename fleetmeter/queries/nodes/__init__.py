"""Queries for CPU pinning, cache topology and labels on cluster nodes."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.jobs import nodes as jobs
from fleetmeter.plans import cache_labels, placement
from fleetmeter.sources.tables import load, table_path
from fleetmeter.workspace import run_folder


def pod_cpu_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cores that each benchmark pod is pinned to, or the shared pool that it runs in."""
    return jobs.report_pod_placement(
        spark, table_path(data_dir, "node_dumps"), run_folder(spark, "placement")
    )


def node_pinning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each worker node has any benchmark pod with exclusive cores."""
    return placement.summarize_pinning(load(spark, data_dir, "node_dumps"))


def node_cache_label_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all node labels, reconcile the cache-group labels, and return the changes per node."""
    return jobs.sync_cache_labels(
        spark, table_path(data_dir, "node_dumps"), run_folder(spark, "labels")
    )


def node_cache_label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's cache-group label keys at inspection time."""
    return cache_labels.get_current_label_keys(load(spark, data_dir, "node_dumps"))


def pod_cache_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pinned pod's cores span multiple L3 caches."""
    return placement.compute_cache_span(load(spark, data_dir, "node_dumps"))


def cpu_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well each CPU policy pins benchmark pods and keeps them within one L3 cache."""
    return placement.compare_policies(load(spark, data_dir, "node_dumps"))


def pod_cache_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of pinned pods that share an L3 cache, directly or transitively."""
    return placement.find_cache_sharing_groups(load(spark, data_dir, "node_dumps"))
