"""CPU placement and L3 cache sharing for benchmark pods.

Each node's data is contained in a single inspection row, and nodes are independent of each other. Placement
is therefore computed with array functions within that row, which avoids shuffling pods or CPUs.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    expr,
    lit,
    regexp_extract,
    replace,
)

from fleetmeter.functions.pairs import tag_keys
from fleetmeter.functions.text import LINE_START, lines
from fleetmeter.operators.parsing import evaluate_once

BENCHMARK_POD_NAME = "sysbench"

# Kubernetes control plane labels, the shared pool's cgroup path, and containerd's container ID format.
CONTROL_PLANE_LABELS = (
    "node-role.kubernetes.io/master",
    "node-role.kubernetes.io/control-plane",
)
SHARED_POOL_PATH = "/sys/fs/cgroup/kubepods.slice/cpuset.cpus"
CONTAINER_SCHEME = "containerd://"
CONTAINER_ID_PREFIX_LENGTH = 12
CONTAINER_PATH_PATTERN = f"cri-containerd-([a-f0-9]{{{CONTAINER_ID_PREFIX_LENGTH}}})"

# A node's pods and cgroup lines are sorted together by container, then pods before cgroups, then input order.
_POD_ENTRIES_SQL = rf"""
    transform(pods, (pod, position) -> named_struct(
        'container', left(regexp_replace(pod.container_id, r'\A{CONTAINER_SCHEME}', ''), {CONTAINER_ID_PREFIX_LENGTH}),
        'is_cgroup', false,
        'position', position,
        'text', pod.pod_name))"""
_CGROUP_ENTRIES_SQL = f"""
    transform(lines, (line, position) -> named_struct(
        'container', regexp_extract(substring_index(line, ':', 1), '{CONTAINER_PATH_PATTERN}'),
        'is_cgroup', true,
        'position', position,
        'text', substr(line, length(substring_index(line, ':', 1)) + 2)))"""

# Match each container's last pod to its first cgroup; the two entries are adjacent after sorting.
_PLACED_PODS_SQL = """
    array_compact(zip_with(entries, slice(entries, 2, size(entries)), (pod, cgroup) -> if(
        NOT pod.is_cgroup AND cgroup.is_cgroup AND pod.container = cgroup.container AND pod.container != '',
        named_struct(
            'container_prefix', pod.container,
            'pod_name', pod.text,
            'pinned', cgroup.text != '',
            'cores', if(cgroup.text != '', cgroup.text, shared_pool)),
        NULL)))"""

# Expand a pod's cpuset list, such as `4-7,9`, into distinct CPU IDs.
_LISTED_CPUS_SQL = r"""
    array_distinct(flatten(transform(
        filter(
            transform(
                regexp_extract_all(pod.cores, r'(?<![^,])\s*+([0-9]{1,4}(?:-[0-9]{1,4})?)\s*+(?![^,])'),
                entry -> CAST(split(entry, '-') AS array<int>)),
            ends -> ends[0] <= element_at(ends, -1)),
        ends -> sequence(ends[0], element_at(ends, -1)))))"""

# Find connected components with a fold: merge each pod's cache set with all accumulated sets that overlap it.
_LINKED_CACHES_SQL = """
    aggregate(array_distinct(pinned.caches), CAST(array() AS array<array<int>>), (sets, caches) -> array_append(
        filter(sets, other -> NOT arrays_overlap(other, caches)),
        array_union(caches, flatten(filter(sets, other -> arrays_overlap(other, caches))))))"""

# Group pods by connected component. A pod with no known cache forms its own group.
_SHARING_GROUPS_SQL = f"""
    transform({_LINKED_CACHES_SQL}, caches -> named_struct(
        'prefixes', filter(pinned, pod -> arrays_overlap(pod.caches, caches)).container_prefix, 'caches', caches))
    || transform(filter(pinned, pod -> size(pod.caches) = 0), pod -> named_struct(
        'prefixes', array(pod.container_prefix), 'caches', pod.caches))"""


def filter_workers(nodes: DataFrame) -> DataFrame:
    """Filter out control plane nodes."""
    return nodes.filter(
        ~arrays_overlap(tag_keys(col("labels")), lit(list(CONTROL_PLANE_LABELS)))
    )


def find_uninspected_workers(nodes: DataFrame) -> DataFrame:
    """Return workers whose cgroups could not be read. Their pods are missing from the results."""
    return filter_workers(nodes).filter("cgroup_text IS NULL").select("node_name")


def pod_placement(
    nodes: DataFrame, name_contains: str = BENCHMARK_POD_NAME
) -> DataFrame:
    """Return each pod's dedicated cores if it is `pinned`, otherwise the shared pool it inherits."""
    return _with_placed_pods(nodes, name_contains).selectExpr(
        "node_name", "inline(pods)"
    )


def summarize_pinning(
    nodes: DataFrame, name_contains: str = BENCHMARK_POD_NAME
) -> DataFrame:
    """Count the placed and pinned pods on each worker."""
    pod_counts = _with_placed_pods(nodes, name_contains).selectExpr(
        "node_name",
        "cgroup_text IS NOT NULL AS inspected",
        "shared_pool",
        "coalesce(array_size(pods), 0L) AS placed_pods",
        "coalesce(array_size(array_remove(pods.pinned, false)), 0L) AS pinned_pods",
    )
    return pod_counts.withColumn("has_pinned_pods", expr("pinned_pods > 0"))


def compute_cache_span(
    nodes: DataFrame, name_contains: str = BENCHMARK_POD_NAME
) -> DataFrame:
    """Count the L3 caches spanned by each pinned pod's cores."""
    pods = _with_pinned_pods(nodes, name_contains).selectExpr(
        "node_name", "cpu_policy", "inline(pinned)"
    )
    return pods.selectExpr(
        "node_name",
        "container_prefix",
        "pod_name",
        "cpu_policy",
        "cpus",
        "size(caches) AS caches",
        "unmapped_cpus",
        "size(caches) > 1 AS crosses",
    )


def find_cache_sharing_groups(
    nodes: DataFrame, name_contains: str = BENCHMARK_POD_NAME
) -> DataFrame:
    """Assign each pinned pod to a group of pods connected, directly or transitively, by shared caches."""
    groups = _with_pinned_pods(nodes, name_contains).selectExpr(
        "node_name", f"inline({_SHARING_GROUPS_SQL})"
    )
    group_stats = groups.selectExpr(
        "node_name",
        "prefixes",
        "array_min(prefixes) AS group_prefix",
        "size(prefixes) AS group_pods",
        "size(caches) AS group_caches",
    )
    return group_stats.selectExpr(
        "node_name",
        "explode(prefixes) AS container_prefix",
        "group_prefix",
        "group_pods",
        "group_caches",
    )


def compare_policies(
    nodes: DataFrame, name_contains: str = BENCHMARK_POD_NAME
) -> DataFrame:
    """Count pinned pods and pods that span multiple caches, per CPU policy and instance type."""
    inspected = _with_pinned_pods(
        nodes.filter("cgroup_text IS NOT NULL"), name_contains
    )
    counts = inspected.groupBy("cpu_policy", "instance_type").agg(
        expr("count(*) AS nodes"),
        expr("coalesce(sum(array_size(pods)), 0) AS placed_pods"),
        expr("coalesce(sum(array_size(pinned)), 0) AS pinned_pods"),
        expr(
            "coalesce(sum(array_size(filter(pinned, pod -> size(pod.caches) > 1))), 0) AS crossing_pods"
        ),
    )
    return counts.withColumn(
        "crossing_share", expr("try_divide(crossing_pods, pinned_pods)")
    )


def summarize_inspections(
    nodes: DataFrame, name_contains: str = BENCHMARK_POD_NAME
) -> DataFrame:
    """Summarize inspection data and pod placement for every node, including control plane nodes."""
    placement_counts = _with_pinned_pods(nodes, name_contains).selectExpr(
        "node_name",
        "array_size(pods) AS placed_pods",
        "array_size(pinned) AS pinned_pods",
        "array_size(filter(pinned, pod -> size(pod.caches) > 1)) AS crossing_pods",
    )
    inspection_counts = nodes.selectExpr(
        "node_name",
        "cgroup_text IS NOT NULL AS inspected",
        "array_size(array_except(labels.key, array(NULL))) AS label_count",
        "array_size(pods) AS pod_count",
        "array_size(array_except(cpu_l3.cpu, array(NULL))) AS mapped_cpus",
        "array_size(array_except(cpu_l3.l3_id, array(NULL))) AS caches",
    )
    joined = inspection_counts.join(placement_counts, "node_name", "left")
    return joined.withColumns(
        {name: expr(f"coalesce({name}, 0L)") for name in joined.columns[2:]}
    )


def _with_placed_pods(nodes: DataFrame, name_contains: str) -> DataFrame:
    """Return workers with their `shared_pool`, and `pods` limited to those that match by name and have a cgroup."""
    text = col("cgroup_text")
    shared_pool_pattern = (
        rf"{LINE_START}{re.escape(SHARED_POOL_PATH)}(?::(.*?))?(?:\r?\n|\z)"
    )
    matching_pods = F.filter(
        "pods", lambda pod: pod["pod_name"].contains(name_contains)
    )
    parsed = evaluate_once(
        filter_workers(nodes).withColumns(
            {"pods": matching_pods, "lines": lines(text)}
        ),
        entries=expr(f"sort_array({_POD_ENTRIES_SQL} || {_CGROUP_ENTRIES_SQL})"),
        shared_pool=replace(regexp_extract(text, shared_pool_pattern, 1), lit(" ")),
    )
    return evaluate_once(parsed, pods=expr(_PLACED_PODS_SQL))


def _with_pinned_pods(nodes: DataFrame, name_contains: str) -> DataFrame:
    """Extend `_with_placed_pods` with the `pinned` pods, mapped to L3 caches using each node's CPU topology."""
    workers = evaluate_once(
        _with_placed_pods(nodes, name_contains),
        pinned=expr(
            f"transform(filter(pods, pod -> pod.pinned), pod -> struct(pod AS pod, {_LISTED_CPUS_SQL} AS cpus))"
        ),
        known=expr(
            "filter(coalesce(cpu_l3, array()), entry -> entry.l3_id IS NOT NULL)"
        ),
    )
    pods_with_caches = expr("""
        transform(pinned, own -> named_struct(
            'container_prefix', own.pod.container_prefix,
            'pod_name', own.pod.pod_name,
            'cpus', size(own.cpus),
            'caches', array_distinct(filter(known, entry -> array_contains(own.cpus, entry.cpu)).l3_id),
            'unmapped_cpus', size(array_except(own.cpus, known.cpu))))""")
    return evaluate_once(workers, pinned=pods_with_caches)
