-- Every CPU of every pinned pod with each of its caches, or with null if it has none.
WITH entries AS (
    SELECT node_name, container_prefix,
           regexp_replace(unnest(string_split(cores, ',')), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS entry
    FROM pod_cpu_placement
    WHERE pinned
), cpus AS (
    SELECT node_name, container_prefix,
           unnest(generate_series(string_split(entry, '-')[1]::INTEGER, string_split(entry, '-')[-1]::INTEGER)) AS cpu
    FROM entries
    WHERE regexp_full_match(entry, '\d{1,4}(-\d{1,4})?')
), caches AS (
    SELECT node_name, unnest(cpu_l3, recursive := true) FROM node_dumps
)
SELECT DISTINCT node_name, container_prefix, cpu, l3_id
FROM cpus
LEFT JOIN (SELECT * FROM caches WHERE l3_id IS NOT NULL) USING (node_name, cpu)
