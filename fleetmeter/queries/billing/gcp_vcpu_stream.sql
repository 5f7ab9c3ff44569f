WITH classified AS (
    SELECT year, month, coalesce(region, 'unknown') AS region,
           CASE WHEN machine_type[1:3] IN ('t2a', 'c4a') THEN 'ARM'
                WHEN machine_type[1:3] IN ('n2d', 'c2d', 't2d', 'c3d') THEN 'AMD'
                ELSE 'Intel' END AS arch,
           coalesce(nullif(regexp_extract(machine_type, '^([a-z0-9]+)-', 1), ''), 'other') AS family,
           CASE WHEN sku ILIKE '%core%' THEN amount ELSE 0 END AS core_hours,
           regexp_extract(machine_type, '-(standard|highcpu|highmem|custom|ultramem|megamem|hypermem)-(\d+)', 2)
               AS stated,
           row_number() OVER (PARTITION BY year, month, coalesce(region, 'unknown'), vm_name, machine_type) AS place
    FROM gcp_vm_charges
)
SELECT 'GCP' AS cloud, year, month, region, arch, family, sum(core_hours) AS vcpu_hours,
       (sum(coalesce(TRY_CAST(stated AS BIGINT), 2)) FILTER (place = 1))::BIGINT AS vcpus
FROM classified
GROUP BY ALL
