SELECT 'AWS' AS cloud, region, size, quantity, total_hours,
       CASE WHEN purchase_option IN ('Reserved', 'Spot', 'On-Demand') THEN purchase_option
            ELSE 'not supported' END AS pricing_model
FROM aws_portfolio_groups
