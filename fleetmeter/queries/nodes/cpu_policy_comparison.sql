SELECT worker.cpu_policy, instance_type, count(DISTINCT node_name) AS nodes, count(pinned) AS placed_pods,
       count(crosses) AS pinned_pods, count(*) FILTER (crosses) AS crossing_pods,
       avg(crosses::INTEGER) AS crossing_share
FROM worker_nodes worker
LEFT JOIN pod_cpu_placement USING (node_name)
LEFT JOIN pod_cache_span USING (node_name, container_prefix)
WHERE cgroup_text IS NOT NULL
GROUP BY ALL
