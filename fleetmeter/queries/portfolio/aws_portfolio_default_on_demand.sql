SELECT 'AWS' AS cloud, region, size, quantity, total_hours,
       CASE WHEN purchase_option IN ('Reserved', 'Spot') THEN purchase_option ELSE 'On-Demand' END AS pricing_model
FROM aws_portfolio_groups
