WITH vms AS (
    SELECT region, machine_type AS size, vm_name,
           CASE WHEN sku ILIKE '%spot%' OR sku ILIKE '%preemptible%' THEN 'Spot' ELSE 'On-Demand' END AS pricing_model
    FROM gcp_vm_charges
    WHERE year = 2026 AND month = 1
)
SELECT 'GCP' AS cloud, region, size, count(DISTINCT vm_name) AS quantity, quantity * 730 AS total_hours, pricing_model
FROM vms
GROUP BY region, size, pricing_model
