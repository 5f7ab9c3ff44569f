-- January's EC2 usage by zone, size and purchase option.
SELECT regexp_replace(line_item_availability_zone, '[a-z]$', '') AS region,
       product_instance_type AS size,
       count(DISTINCT line_item_resource_id) AS quantity,
       round(sum(line_item_usage_amount))::BIGINT AS total_hours,
       pricing_purchase_option AS purchase_option
FROM aws_usage
WHERE year = '2026' AND month = '01' AND line_item_line_item_type = 'Usage'
  AND line_item_product_code = 'AmazonEC2' AND line_item_usage_type LIKE '%BoxUsage%'
GROUP BY line_item_availability_zone, product_instance_type, pricing_purchase_option
