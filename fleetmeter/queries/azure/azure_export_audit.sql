WITH files AS (
    SELECT DISTINCT file_path FROM export_lines WHERE starts_with(file_path, 'azure/')
), readable AS (
    SELECT file_path FROM azure_columns WHERE field IN ('usage_date', 'quantity') GROUP BY ALL HAVING count(*) = 2
), records AS (
    SELECT file_path, outcome, resource_id FROM azure_usage_resolve JOIN azure_records USING (file_path, line_no)
)
SELECT file_path,
       CASE WHEN file_path IN (SELECT file_path FROM readable) THEN 'read' ELSE 'skipped' END AS status,
       count(outcome) AS rows_scanned,
       count(*) FILTER (outcome = 'used') AS rows_used,
       count(*) FILTER (outcome = 'no_vcpus') AS rows_no_vcpus,
       count(nullif(resource_id, '')) FILTER (outcome = 'used') > 0 AS has_resource_ids
FROM files
LEFT JOIN records USING (file_path)
GROUP BY file_path
