WITH entries AS (SELECT node_name, unnest(labels).key AS label_key FROM node_dumps)
SELECT DISTINCT * FROM entries WHERE label_key IS NOT NULL
