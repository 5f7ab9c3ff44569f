-- Each text's values by key, also as whole numbers. In INFO files a key's last line counts, elsewhere its first.
WITH chosen AS (
    SELECT object_key, key, arg_min(value, CASE WHEN object_key LIKE '%/INFO' THEN -place ELSE place END) AS value
    FROM report_lines
    WHERE key IS NOT NULL
    GROUP BY ALL
), maps AS (
    SELECT object_key, map_from_entries(list((key, value))) AS field,
           map_from_entries(list((key, TRY_CAST(regexp_extract(value, '^\d{1,18}$') AS BIGINT)))) AS whole
    FROM chosen
    GROUP BY ALL
)
SELECT object_key, last_modified, field, whole
FROM bench_objects
LEFT JOIN maps USING (object_key)
WHERE content IS NOT NULL
