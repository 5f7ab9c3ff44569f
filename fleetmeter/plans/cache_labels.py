"""Node labels that tell the scheduler how many L3 cache groups a node has."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, expr, inline

from fleetmeter.functions.pairs import deduplicate_by_key, tag_keys

# The label prefix and the numbered keys managed by the sync.
CACHE_LABEL = "custom.io/ccd-group"
MANAGED_KEYS = tuple(f"{CACHE_LABEL}-{group}" for group in range(51))

# A detected count of zero or above MAX_GROUPS is treated as invalid and replaced with FALLBACK_GROUPS.
MAX_GROUPS = 10
FALLBACK_GROUPS = 6

LABEL_KEY_COLUMNS = ("node_name", "key")


def get_current_label_keys(nodes: DataFrame) -> DataFrame:
    """Return the count and a sorted, comma-separated list of each node's cache group label keys."""
    keys = array_sort(
        F.filter(tag_keys(col("labels")), lambda key: key.contains(CACHE_LABEL))
    )
    return nodes.withColumn("keys", keys).selectExpr(
        "node_name", "size(keys) AS key_count", "array_join(keys, ',') AS label_keys"
    )


def explode_labels(nodes: DataFrame) -> DataFrame:
    """Explode labels into one row per node and label key."""
    return nodes.select("node_name", inline(deduplicate_by_key(col("labels"))))


def cache_groups(nodes: DataFrame) -> DataFrame:
    """Return each node's detected and effective cache group counts and its desired label `keys`."""
    group_counts = nodes.selectExpr(
        "node_name",
        "coalesce(array_size(array_except(cpu_l3.l3_id, array(NULL))), 0) AS detected_groups",
        f"if(detected_groups BETWEEN 1 AND {MAX_GROUPS}, detected_groups, {FALLBACK_GROUPS}) AS cache_groups",
    )
    return group_counts.selectExpr(
        "*",
        f"transform(sequence(0, cache_groups - 1), n -> '{CACHE_LABEL}-' || n) AS keys",
    )


def compute_label_changes(labels: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the `insert`, `update` and `delete` changes that reconcile the managed labels of nodes in `groups`."""
    # Each managed key appears at most once per node, which bounds the map size.
    managed_by_node = labels.filter(f"key IN {MANAGED_KEYS}").groupBy("node_name")
    current_labels = managed_by_node.agg(
        expr("map_from_entries(collect_list(struct(key, value))) AS held")
    )
    joined = groups.join(current_labels, "node_name", "left").withColumn(
        "key", expr("explode(array_union(keys, coalesce(map_keys(held), array())))")
    )
    change_expr = """
        CASE WHEN NOT array_contains(keys, key) THEN 'delete'
             WHEN held IS NULL OR NOT map_contains_key(held, key) THEN 'insert'
             WHEN held[key] IS DISTINCT FROM 'true' THEN 'update'
        END AS change"""
    return joined.selectExpr(*LABEL_KEY_COLUMNS, "'true' AS value", change_expr).filter(
        "change IS NOT NULL"
    )


def apply_changes(labels_and_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the stored labels, which are the rows with a null `change`."""
    merged = labels_and_changes.groupBy(*LABEL_KEY_COLUMNS).agg(
        expr("max_by(value, change IS NOT NULL) AS value"),
        expr("count_if(change = 'delete') AS deletes"),
    )
    return merged.filter("deletes = 0").drop("deletes")


def summarize_sync(
    groups: DataFrame, changes: DataFrame, labels_after: DataFrame
) -> DataFrame:
    """Summarize a sync per node with the added, removed and final label counts and the applied keys."""
    combined = changes.select("node_name", "change").unionByName(
        labels_after.selectExpr("node_name", "NULL AS change")
    )
    counts = combined.groupBy("node_name").agg(
        expr("int(count_if(change = 'insert')) AS added"),
        expr("int(count_if(change = 'delete')) AS removed"),
        expr("int(count_if(change IS NULL)) AS labels_after"),
    )
    return groups.join(counts, "node_name").selectExpr(
        "* EXCEPT (keys)", "array_join(keys, ',') AS applied_keys"
    )
