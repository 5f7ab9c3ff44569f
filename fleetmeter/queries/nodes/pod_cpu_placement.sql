WITH listed AS (
    SELECT node_name, pool, generate_subscripts(pods, 1) AS place, unnest(pods) AS pod FROM worker_nodes
), wanted AS (
    SELECT node_name, pool, regexp_replace(pod.container_id, '^containerd://', '')[1:12] AS container_prefix,
           arg_max(pod.pod_name, place) AS pod_name
    FROM listed
    WHERE contains(pod.pod_name, 'sysbench')
    GROUP BY ALL
), containers AS (
    SELECT node_name, nullif(regexp_extract(path, 'cri-containerd-([a-f0-9]{12})', 1), '') AS container_prefix,
           arg_min(cores, place) AS own
    FROM cgroup_lines
    GROUP BY ALL
)
SELECT node_name, container_prefix, pod_name, own != '' AS pinned, coalesce(nullif(own, ''), pool) AS cores
FROM wanted
JOIN containers USING (node_name, container_prefix)
