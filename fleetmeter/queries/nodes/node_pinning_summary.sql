SELECT node_name, cgroup_text IS NOT NULL AS inspected, CASE WHEN cgroup_text IS NOT NULL THEN pool END AS shared_pool,
       count(pinned) AS placed_pods, count(*) FILTER (pinned) AS pinned_pods,
       count(*) FILTER (pinned) > 0 AS has_pinned_pods
FROM worker_nodes
LEFT JOIN pod_cpu_placement USING (node_name)
GROUP BY ALL
