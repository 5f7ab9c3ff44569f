-- Every distinct trimmed key, with its file name (empty for a folder marker) and its folders.
WITH trimmed AS (
    SELECT DISTINCT regexp_replace(object_key, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS path FROM bench_objects
)
SELECT path, string_split(path, '/')[-1] AS name,
       [segment FOR segment IN array_pop_back(string_split(path, '/')) IF segment != ''] AS folders
FROM trimmed
