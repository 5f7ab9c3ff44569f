"""Parse saved cluster node inspections into rows of the `node_dumps` table.

An inspection directory contains node lists as `*.json` files, and one subdirectory per node with:

- `pods.txt`: lines of the form `POD_NAME CONTAINER_ID`;
- `cpusets.txt`: lines of the form `path:cpus`, unless the inspection failed;
- `caches.txt`: lines such as `CPU 3 -> L3 Cache 0`.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    map_entries,
    max_by,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from fleetmeter.functions.text import (
    INLINE_WHITESPACE_PATTERN,
    LINE_START,
    last_path_segment,
    non_empty,
)
from fleetmeter.operators.parsing import with_json_object
from fleetmeter.sources.saved_files import (
    ParseResult,
    materialize_parsed,
    read_folder,
    unreadable,
)

PODS = "pods.txt"
CPU_SETS = "cpusets.txt"
CACHES = "caches.txt"
INSTANCE_TYPE_LABEL = "node.kubernetes.io/instance-type"

_NODE_LIST_SCHEMA = (
    "items array<struct<metadata: struct<name: string, labels: map<string, string>>>>"
)
_POD_LINE_PATTERN = rf"{LINE_START}{INLINE_WHITESPACE_PATTERN}*+(\S++){INLINE_WHITESPACE_PATTERN}*+(\S*+)"
_CACHE_LINE_PATTERN = "CPU (-?[0-9]++) -> L3 Cache (-?[0-9]++)"


def read_inspections(spark: SparkSession, folder: str) -> ParseResult:
    """Return one row per listed node, using the latest version of any node or file that was saved more than once."""
    files = read_folder(spark, folder)
    path = col("path")
    node_lists = with_json_object(
        files.filter(path.isNull() | path.endswith(".json")),
        "list",
        col("body"),
        _NODE_LIST_SCHEMA,
    )
    node_lists = materialize_parsed(node_lists, "list")
    nodes = (
        node_lists.selectExpr("saved_at", "inline(list.items.metadata)")
        .filter("name IS NOT NULL")
        .groupBy(col("name").alias("node_name"))
        .agg(max_by("labels", "saved_at").alias("labels"))
    )

    def get_latest_body(file_name: str, alias: str):
        return max_by(
            "body", when(last_path_segment(path) == file_name, col("saved_at"))
        ).alias(alias)

    node_files = (
        files.filter(last_path_segment(path).isin(PODS, CPU_SETS, CACHES))
        .groupBy(regexp_replace(path, r"/[^/]*\z", "").alias("node_name"))
        .agg(
            get_latest_body(PODS, "pods"),
            get_latest_body(CPU_SETS, "cgroup_text"),
            get_latest_body(CACHES, "caches"),
        )
    )
    pod_names, container_ids = (
        regexp_extract_all("pods", lit(_POD_LINE_PATTERN), group) for group in (1, 2)
    )
    cpu_ids, cache_ids = (
        regexp_extract_all("caches", lit(_CACHE_LINE_PATTERN), group)
        for group in (1, 2)
    )
    pods = arrays_zip(pod_names, transform(container_ids, non_empty))
    rows = nodes.join(node_files, "node_name", "left").select(
        "node_name",
        col("labels")[INSTANCE_TYPE_LABEL].alias("instance_type"),
        lit(None).cast("string").alias("cpu_policy"),
        map_entries("labels").alias("labels"),
        pods.cast("array<struct<pod_name: string, container_id: string>>").alias(
            "pods"
        ),
        "cgroup_text",
        arrays_zip(cpu_ids, cache_ids)
        .try_cast("array<struct<cpu: int, l3_id: int>>")
        .alias("cpu_l3"),
    )
    return ParseResult(rows, unreadable(node_lists.filter("list.items IS NULL")))
