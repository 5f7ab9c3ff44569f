WITH wanted AS (
    SELECT 'm7a.' || unnest(['xlarge', '2xlarge', '4xlarge', '8xlarge', '12xlarge', '16xlarge', '24xlarge', '32xlarge',
                             '48xlarge', 'metal-48xl']) AS instance_type
), hosts AS (
    SELECT * FROM named_instances WHERE state IN ('pending', 'running') AND contains(name, 'benchmark')
)
SELECT instance_type, CASE WHEN count(instance_id) > 0 THEN 'reuse' ELSE 'launch' END AS action,
       count(instance_id) AS candidates, min(instance_id) AS instance_id,
       arg_min(state, instance_id) AS state, arg_min(name, instance_id) AS name
FROM wanted
LEFT JOIN hosts USING (instance_type)
GROUP BY instance_type
