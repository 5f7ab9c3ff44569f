SELECT 'AWS' AS cloud, regexp_replace(zone_name, '[a-z]$', '') AS region, size,
       count(DISTINCT resource_id) AS quantity, round(sum(hours))::BIGINT AS total_hours,
       CASE WHEN arn != '' THEN 'Reserved' WHEN term = 'Spot' THEN 'Spot' ELSE 'On-Demand' END AS pricing_model
FROM legacy_instance_charges
WHERE line_item_type = 'Usage' AND size != ''
GROUP BY zone_name, size, arn, term
