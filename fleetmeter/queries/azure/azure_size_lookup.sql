WITH entries AS (
    SELECT *, [entry.value FOR entry IN capabilities IF entry.name = 'vCPUs'][-1] AS listed FROM azure_sizes
), valid AS (
    SELECT regexp_replace(size_name, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS size,
           TRY_CAST(trunc(TRY_CAST(map_vcpus AS DOUBLE)) AS BIGINT) AS vcpus, origin, entry_no
    FROM entries
    WHERE origin = 'map'
      AND regexp_full_match(map_vcpus, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
    UNION ALL
    SELECT nullif(size_name, ''), nullif(TRY_CAST(listed AS BIGINT), 0), origin, entry_no
    FROM entries
    WHERE origin = 'sku' AND regexp_full_match(listed, '[[:space:]]*[+-]?\d+[[:space:]]*')
)
SELECT size, vcpus, origin
FROM valid
WHERE size IS NOT NULL AND vcpus IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY size ORDER BY origin DESC, entry_no DESC) = 1
