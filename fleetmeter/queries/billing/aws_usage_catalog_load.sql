SELECT year, month, count(*) AS row_count, count(DISTINCT line_item_id) AS line_items,
       count(DISTINCT line_item_usage_account_id) AS accounts, timezone('UTC', max(delivered_at)) AS last_delivered_at
FROM aws_usage
GROUP BY ALL
