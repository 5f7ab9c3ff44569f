WITH levels AS (
    SELECT folders, generate_subscripts(folders, 1) AS depth FROM listed_keys
), nodes AS (
    SELECT 'file' AS kind, path, name, folders AS above FROM listed_keys WHERE name != ''
    UNION
    SELECT 'folder', array_to_string(folders[1:depth], '/'), folders[depth], folders[1:depth - 1] FROM levels
)
SELECT kind, path, name, coalesce(array_to_string(above, '/'), '') AS parent, (len(above) + 1)::INTEGER AS depth,
       row_number() OVER (
           PARTITION BY above ORDER BY kind DESC, CASE kind WHEN 'file' THEN lower(name) ELSE name END, path
       ) AS position
FROM nodes
