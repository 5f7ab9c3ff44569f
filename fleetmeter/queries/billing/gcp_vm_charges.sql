-- The Compute Engine rows that carry a machine type.
WITH charges AS (
    SELECT year(timezone('UTC', usage_start_time))::INTEGER AS year,
           month(timezone('UTC', usage_start_time))::INTEGER AS month,
           location.region, resource.name AS vm_name, sku.description AS sku, usage.amount_in_pricing_units AS amount,
           [entry.value FOR entry IN system_labels IF entry.key = 'compute.googleapis.com/machine_spec'][1]
               AS machine_type
    FROM gcp_billing
    WHERE service.description = 'Compute Engine'
)
SELECT * FROM charges WHERE machine_type IS NOT NULL
