-- The nodes that are not control nodes, with their shared pool.
WITH pools AS (
    SELECT node_name, replace(first(cores ORDER BY place), ' ', '') AS pool
    FROM cgroup_lines
    WHERE path = '/sys/fs/cgroup/kubepods.slice/cpuset.cpus'
    GROUP BY ALL
)
SELECT node_dumps.*, coalesce(pool, '') AS pool
FROM node_dumps
LEFT JOIN pools USING (node_name)
WHERE node_name NOT IN (
    SELECT node_name FROM node_label_keys
    WHERE label_key IN ('node-role.kubernetes.io/master', 'node-role.kubernetes.io/control-plane'))
