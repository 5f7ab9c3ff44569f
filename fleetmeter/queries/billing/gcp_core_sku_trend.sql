SELECT year(timezone('UTC', usage_start_time))::INTEGER AS year,
       month(timezone('UTC', usage_start_time))::INTEGER AS month,
       sku.description AS sku, sum(coalesce(usage.amount_in_pricing_units, 0)) AS usage_hours
FROM gcp_billing
WHERE service.description = 'Compute Engine' AND contains(sku.description, 'Core')
  AND usage_start_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  AND usage_start_time < TIMESTAMPTZ '2026-02-01 00:00:00+00'
GROUP BY ALL
