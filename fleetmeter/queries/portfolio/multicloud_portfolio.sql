SELECT * FROM aws_portfolio_export
UNION ALL SELECT * FROM gcp_portfolio_export
UNION ALL SELECT * FROM azure_resource_portfolio
