SELECT region, size, pricing_model,
       coalesce(billed.quantity, 0) AS billed_quantity,
       coalesce(listed.quantity, 0) AS snapshot_quantity,
       (snapshot_quantity - billed_quantity) * 730 AS hours_gap,
       CASE sign(hours_gap) WHEN 0 THEN 'equal' WHEN 1 THEN 'snapshot_over' ELSE 'snapshot_under' END AS finding
FROM gcp_portfolio_export billed
FULL JOIN gcp_asset_portfolio listed USING (region, size, pricing_model)
