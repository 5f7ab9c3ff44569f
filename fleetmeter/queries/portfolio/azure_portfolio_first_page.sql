SELECT (row_number() OVER (ORDER BY size, region, pricing_model))::INTEGER AS position, *,
       count(*) OVER () AS total_groups, count(*) OVER () > 1000 AS truncated
FROM azure_resource_portfolio
QUALIFY position <= 1000
