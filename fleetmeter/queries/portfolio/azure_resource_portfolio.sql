SELECT cloud, region, size, count(*) AS quantity, count(*) * 730 AS total_hours, pricing_model
FROM snapshot_vms
WHERE cloud = 'Azure'
GROUP BY ALL
