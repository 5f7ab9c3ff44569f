WITH pricing AS (
    SELECT file_path, line_no, lower(arg_min(trimmed, place)) AS stated
    FROM csv_cells
    WHERE lower(name) = 'pricingmodel'
    GROUP BY ALL
)
SELECT 'Azure' AS cloud,
       regexp_replace(coalesce(region, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS region,
       coalesce(size, '') AS size,
       count(DISTINCT nullif(lower(regexp_replace(resource_id, '^[[:space:]]+|[[:space:]]+$', '', 'g')), ''))
           AS quantity,
       TRY_CAST(round(sum(hours)) AS BIGINT) AS total_hours,
       CASE stated WHEN 'spot' THEN 'Spot' WHEN 'reservation' THEN 'Reserved' ELSE 'On-Demand' END AS pricing_model
FROM azure_details
LEFT JOIN pricing USING (file_path, line_no)
WHERE year = 2026 AND month = 1 AND NOT not_vm AND coalesce(lower(category), 'virtual machines') = 'virtual machines'
GROUP BY ALL
