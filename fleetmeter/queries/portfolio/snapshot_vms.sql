-- The VMs in the GCP and Azure snapshots.
WITH assets AS (
    SELECT json_extract(body, '$.resource.data') AS asset FROM valid_documents WHERE kind = 'gcp_asset'
), gcp AS (
    SELECT regexp_extract(string_split(asset->>'$.zone', '/')[-1], '[a-z]+-[a-z]+[0-9]+') AS region,
           string_split(asset->>'$.machineType', '/')[-1] AS size,
           (asset->>'$.scheduling.provisioningModel') = 'SPOT'
               OR json_extract(asset, '$.scheduling.preemptible')::VARCHAR = 'true' AS spot,
           (asset->>'$.status') = 'RUNNING' AS running
    FROM assets
), vms AS (
    SELECT 'GCP' AS cloud, * FROM gcp WHERE region != '' AND size IS NOT NULL
    UNION ALL
    SELECT 'Azure',
           coalesce(body->>'$.location', ''),
           coalesce(body->>'$.properties.hardwareProfile.vmSize', ''),
           lower(body->>'$.properties.priority') = 'spot',
           lower(body->>'$.properties.extended.instanceView.powerState.code') = 'powerstate/running'
    FROM valid_documents
    WHERE kind = 'azure_resource' AND lower(body->>'$.type') = 'microsoft.compute/virtualmachines'
)
SELECT cloud, region, size, CASE WHEN spot THEN 'Spot' ELSE 'On-Demand' END AS pricing_model, running FROM vms
