SELECT instance_id, 'missing_autostop' AS finding, instance_type, region, name
FROM named_instances
WHERE instance_id NOT IN (SELECT instance_id FROM instance_tags WHERE tag_key = 'AutoStop')
UNION ALL
SELECT instance_id, 'untagged', instance_type, region, name
FROM named_instances
WHERE instance_id NOT IN (SELECT instance_id FROM instance_tags WHERE tag_key != 'Name')
