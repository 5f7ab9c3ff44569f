SELECT node_name, container_prefix, pod_name, cpu_policy,
       count(DISTINCT cpu)::INTEGER AS cpus, count(DISTINCT l3_id)::INTEGER AS caches,
       (count(cpu) FILTER (l3_id IS NULL))::INTEGER AS unmapped_cpus, count(DISTINCT l3_id) > 1 AS crosses
FROM pod_cpu_placement
JOIN node_dumps USING (node_name)
LEFT JOIN pod_cpu_caches USING (node_name, container_prefix)
WHERE pinned
GROUP BY ALL
