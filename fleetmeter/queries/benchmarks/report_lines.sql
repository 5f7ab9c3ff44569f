-- Every line of every text in the bucket, with its words and, if it has a colon, its key and value.
WITH split AS (
    SELECT object_key, regexp_split_to_array(content, '\r?\n') AS lines FROM bench_objects
), single AS (
    SELECT object_key, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split
)
SELECT *, regexp_extract_all(line, '[^[:space:]]+') AS words, nullif(strpos(line, ':'), 0) AS colon,
       regexp_replace(left(line, colon - 1), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS key,
       regexp_replace(substr(line, colon + 1), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS value
FROM single
