SELECT *, false AS added FROM instance_tags
UNION ALL
SELECT instance_id, 'AutoStop', 'true', true FROM tag_compliance WHERE finding = 'missing_autostop'
