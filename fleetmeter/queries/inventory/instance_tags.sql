-- One row per instance and tag key, with the key's first value.
WITH entries AS (
    SELECT instance_id, generate_subscripts(tags, 1) AS place, unnest(tags) AS tag FROM ec2_instances
)
SELECT instance_id, tag.key AS tag_key, first(tag.value ORDER BY place) AS tag_value
FROM entries
WHERE tag.key IS NOT NULL
GROUP BY ALL
