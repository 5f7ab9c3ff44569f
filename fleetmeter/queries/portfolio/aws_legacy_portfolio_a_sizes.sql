SELECT 'AWS' AS cloud, regexp_replace(zone_name, '[a-z]$', '') AS region, size,
       count(DISTINCT resource_id) AS quantity, round(sum(hours))::BIGINT AS total_hours,
       CASE WHEN purchase_option IN ('Reserved', 'Spot', 'On-Demand') THEN purchase_option
            ELSE 'not supported' END AS pricing_model
FROM legacy_instance_charges
WHERE record_type = 'LineItem' AND contains(size, 'a.')
GROUP BY zone_name, size, purchase_option
