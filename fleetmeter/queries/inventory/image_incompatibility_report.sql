SELECT image_id, region, platform, owner_alias, image_name,
       CASE WHEN architecture = 'x86_64' THEN 'No AMD instances compatible (marketplace restrictions)'
            ELSE 'Architecture ' || coalesce(architecture, 'None') || ' not AMD compatible' END AS error_message
FROM first_available_probes
WHERE image_id NOT IN (SELECT image_id FROM image_compatibility_check)
UNION ALL
SELECT DISTINCT image_id, 'none', 'unknown', 'unknown', 'unknown', 'AMI not found in any region'
FROM image_probes
WHERE image_id NOT IN (SELECT image_id FROM first_available_probes)
