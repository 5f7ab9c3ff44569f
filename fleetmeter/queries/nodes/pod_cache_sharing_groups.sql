WITH RECURSIVE uses AS (
    SELECT DISTINCT node_name, container_prefix AS pod, l3_id FROM pod_cpu_caches
), reachable AS (
    SELECT node_name, container_prefix, container_prefix AS pod FROM pod_cpu_placement WHERE pinned
    UNION
    SELECT reachable.node_name, container_prefix, neighbour.pod
    FROM reachable
    JOIN uses own USING (node_name, pod)
    JOIN uses neighbour ON neighbour.node_name = own.node_name AND neighbour.l3_id = own.l3_id
)
SELECT node_name, container_prefix, min(pod) AS group_prefix,
       count(DISTINCT pod)::INTEGER AS group_pods, count(DISTINCT l3_id)::INTEGER AS group_caches
FROM reachable
LEFT JOIN uses USING (node_name, pod)
GROUP BY ALL
