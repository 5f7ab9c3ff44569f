WITH matching AS (
    SELECT * FROM listed_keys WHERE name != '' AND contains(lower(path), 'flame')
), levels AS (
    SELECT folders, generate_subscripts(folders, 1) AS depth FROM matching
)
SELECT 'folder' AS kind, array_to_string(folders[1:depth], '/') AS path, count(*) AS matching_files
FROM levels
GROUP BY ALL
UNION ALL
SELECT 'file', path, 1 FROM matching
