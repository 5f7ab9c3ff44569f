-- January's legacy records that bill EC2 running time.
WITH records AS (
    SELECT map_from_entries(list((name, value))) AS field, max(number) FILTER (name = 'usage_amount') AS hours
    FROM csv_cells
    WHERE starts_with(file_path, 'aws_legacy/year=2026/month=01/')
    GROUP BY file_path, line_no
)
SELECT field['record_type'] AS record_type,
       field['line_item_type'] AS line_item_type,
       coalesce(field['availability_zone'], '') AS zone_name,
       coalesce(field['product_instance_type'], '') AS size,
       coalesce(field['resource_id'], '') AS resource_id,
       coalesce(field['purchase_option'], '') AS purchase_option,
       coalesce(field['pricing_term'], '') AS term,
       coalesce(field['reserved_instance_arn'], '') AS arn,
       hours
FROM records
WHERE field['product_code'] = 'AmazonEC2' AND contains(field['usage_type'], 'BoxUsage')
