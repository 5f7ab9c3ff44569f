-- The line items of the reporting year that bill EC2 running time.
WITH typed AS (
    SELECT * REPLACE (TRY_CAST(year AS INTEGER) AS year, TRY_CAST(month AS INTEGER) AS month)
    FROM aws_usage
    WHERE line_item_product_code = 'AmazonEC2' AND contains(line_item_usage_type, 'BoxUsage')
)
SELECT year, month, line_item_id, delivered_at,
       line_item_usage_account_id AS account_id,
       line_item_usage_start_date AS used_at,
       line_item_resource_id AS resource_id,
       line_item_usage_amount AS hours,
       product_instance_type AS instance_type,
       regexp_replace(line_item_availability_zone, '[a-z]$', '') AS region,
       string_split(product_instance_type, '.')[1] AS family,
       CASE WHEN regexp_matches(family, '^a1$|[0-9][a-z]*g[a-z]*$') THEN 'ARM'
            WHEN regexp_matches(family, '[0-9][a-z]*a[a-z]*$') THEN 'AMD'
            ELSE 'Intel' END AS arch,
       CASE WHEN regexp_full_match(product_vcpu, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            THEN TRY_CAST(product_vcpu AS DOUBLE) END AS vcpu,
       line_item_line_item_type = 'Usage' AND vcpu > 0 AND isfinite(vcpu) AS qualifies
FROM typed
WHERE (year = 2025 AND month BETWEEN 2 AND 12) OR (year = 2026 AND month = 1)
