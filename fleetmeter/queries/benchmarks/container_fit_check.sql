WITH hosts AS (
    SELECT object_key, whole['CPU(s)'] AS host_cpus, whole['Memory GB'] AS host_gb,
           regexp_extract_all(field['Args'], '[^[:space:]]+') AS words
    FROM report_fields
    WHERE object_key LIKE '%/host.txt'
), single AS (
    SELECT object_key, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM hosts
), requests AS (
    SELECT *, regexp_matches(word, '^\d+\..') AS counted,
           CASE WHEN counted THEN string_split(word, '.')[1]::BIGINT ELSE 1 END AS copies,
           CASE WHEN counted THEN substr(word, strpos(word, '.') + 1) ELSE word END AS shape
    FROM single
), shapes (shape, cpus) AS (
    VALUES ('xlarge', 4), ('2xlarge', 8), ('4xlarge', 16), ('8xlarge', 32), ('12xlarge', 48),
           ('16xlarge', 64), ('24xlarge', 96), ('32xlarge', 128), ('metal-48xl', 192)
)
SELECT object_key, coalesce(sum(copies), 0)::BIGINT AS containers,
       CASE WHEN count(word) = count(cpus) THEN coalesce(sum(copies * cpus), 0)::BIGINT END AS required_cpus,
       4 * required_cpus AS required_gb,
       CASE WHEN count(word) = 0 THEN 'no_request'
            WHEN required_cpus IS NULL THEN 'invalid_shape'
            WHEN host_cpus IS NULL OR host_gb IS NULL THEN 'unknown_host'
            WHEN required_cpus > host_cpus OR required_gb > host_gb THEN 'too_large'
            ELSE 'fits' END AS status,
       CASE WHEN containers > 1 THEN string_agg(CASE copies WHEN 1 THEN shape ELSE word END, '_' ORDER BY place) END
           AS group_label
FROM hosts
LEFT JOIN requests USING (object_key)
LEFT JOIN shapes USING (shape)
GROUP BY object_key, host_cpus, host_gb
