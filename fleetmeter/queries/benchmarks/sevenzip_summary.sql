WITH scores AS (
    SELECT object_key, label, count(*) AS lines, max(rating) AS best, sum(coalesce(rating, 0)) // count(*) AS mean
    FROM sevenzip_ratings
    GROUP BY ALL
)
SELECT logs.object_key, nullif(field['Instance Type'], '') AS instance_type,
       coalesce(packing.lines, 0)::INTEGER AS runs,
       CASE WHEN runs = 0 THEN 0 ELSE packing.best END AS best_compress,
       coalesce(packing.mean, 0)::BIGINT AS avg_compress,
       CASE WHEN runs = 0 THEN 0 ELSE unpacking.best END AS best_decompress,
       coalesce(unpacking.mean, 0)::BIGINT AS avg_decompress
FROM report_fields logs
LEFT JOIN scores packing ON packing.object_key = logs.object_key AND packing.label = 'Tot:'
LEFT JOIN scores unpacking ON unpacking.object_key = packing.object_key AND unpacking.label = 'Avr:'
WHERE logs.object_key LIKE '%/7zip.txt'
