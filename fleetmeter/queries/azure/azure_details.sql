-- The export records with their JSON details, the size that those state, and whether they are about something else.
WITH unwrapped AS (
    SELECT *,
           CASE WHEN trimmed_info LIKE '"%"'
                THEN replace(substr(trimmed_info, 2, length(trimmed_info) - 2), '""', '"')
                ELSE trimmed_info END AS bare,
           CASE WHEN json_valid(bare) THEN bare END AS details
    FROM azure_records
)
SELECT *,
       [item FOR item IN json_extract(details, ['$.ServiceType', '$.serviceType'])
             IF item::VARCHAR NOT IN ('null', '""', '0', '0.0')][1] ->> '$' AS size,
       coalesce(category NOT ILIKE '%virtual machines%', service NOT ILIKE '%compute%', false) AS not_vm
FROM unwrapped
