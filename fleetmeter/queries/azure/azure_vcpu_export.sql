WITH used AS (
    SELECT resolved.*,
           regexp_replace(coalesce(nullif(region, ''), 'unknown'), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS region,
           lower(regexp_replace(nullif(resource_id, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS instance,
           replace(size, 'Standard_', '') AS short_size,
           regexp_extract(short_size, '^[A-Za-z]+[0-9]+(?:-[0-9]+)?([a-z]*)', 1) AS letters,
           CASE WHEN letters LIKE '%p%' THEN 'ARM' WHEN letters LIKE '%a%' THEN 'AMD' ELSE 'Intel' END AS arch,
           coalesce(nullif(string_split(short_size, '_')[1], ''), 'other') AS family
    FROM azure_usage_resolve resolved
    JOIN azure_export_ingest USING (file_path, line_no)
    WHERE outcome = 'used'
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY year, month, region, arch, family, instance ORDER BY file_path DESC, line_no DESC) AS recency
    FROM used
)
SELECT 'Azure' AS cloud, year, month, region, arch, family, round_even(sum(hours * vcpus), 2) AS vcpu_hours,
       (sum(vcpus) FILTER (recency = 1 AND instance IS NOT NULL))::BIGINT AS vcpus
FROM ranked
GROUP BY ALL
