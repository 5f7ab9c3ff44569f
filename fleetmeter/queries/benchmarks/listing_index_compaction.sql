WITH terms AS (
    SELECT unnest(['FLAME', 'ÜBERSICHT', '結果', '7z', '.zip', 'm6a-large_', 'run00000', 'logs//', 'e g', 'no-such-file',
                   'x']) AS term
), retained AS (
    SELECT regexp_replace(object_key, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS path
    FROM bench_objects
    WHERE timezone('UTC', last_modified) >= TIMESTAMP '2026-01-01'
), shown AS (
    SELECT *
    FROM listed_keys
    JOIN terms ON length(term) < 2 OR (name != '' AND contains(lower(path), lower(term)))
    WHERE path IN (SELECT path FROM retained)
), levels AS (
    SELECT term, name, folders, generate_subscripts(folders, 1) AS depth FROM shown
)
SELECT term, 'folder' AS kind, array_to_string(folders[1:depth], '/') AS path,
       count(*) FILTER (name != '') AS matching_files
FROM levels
GROUP BY ALL
UNION ALL
SELECT term, 'file', path, 1 FROM shown WHERE name != ''
