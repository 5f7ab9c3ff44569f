SELECT 'AWS' AS cloud, regexp_replace(line_item_availability_zone, '[a-z]$', '') AS region,
       product_instance_type AS size, count(DISTINCT line_item_resource_id) AS quantity,
       round(sum(line_item_usage_amount))::BIGINT AS total_hours,
       CASE WHEN pricing_purchase_option IN ('Reserved', 'Spot', 'On-Demand') THEN pricing_purchase_option
            ELSE 'not supported' END AS pricing_model
FROM aws_usage
WHERE year = '2026' AND month = '01' AND line_item_line_item_type = 'Usage'
  AND line_item_product_code = 'AmazonEC2' AND line_item_usage_type LIKE '%BoxUsage%'
GROUP BY ALL
