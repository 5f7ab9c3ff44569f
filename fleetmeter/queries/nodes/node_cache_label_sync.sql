WITH nodes AS (
    SELECT node_name,
           coalesce(len(list_distinct([entry.l3_id FOR entry IN cpu_l3])), 0)::INTEGER AS detected_groups,
           CASE WHEN detected_groups = 0 OR detected_groups > 10 THEN 6 ELSE detected_groups END AS cache_groups,
           coalesce(list_distinct([entry.key FOR entry IN labels]), []) AS held
    FROM node_dumps
), planned AS (
    SELECT *, ['custom.io/ccd-group-' || n FOR n IN range(cache_groups)] AS wanted,
           ['custom.io/ccd-group-' || n FOR n IN range(cache_groups, 51)] AS unwanted
    FROM nodes
)
SELECT node_name, detected_groups, cache_groups,
       (cache_groups - len(list_intersect(held, wanted)))::INTEGER AS added,
       len(list_intersect(held, unwanted))::INTEGER AS removed,
       (len(held) + added - removed)::INTEGER AS labels_after,
       array_to_string(wanted, ',') AS applied_keys
FROM planned
