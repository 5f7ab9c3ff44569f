SELECT image_id, region, architecture, platform, owner_alias, image_name,
       array_to_string(passed, ';') AS compatible_types
FROM first_available_probes
WHERE architecture = 'x86_64' AND len(passed) > 0
