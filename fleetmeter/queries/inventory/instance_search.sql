WITH found AS (
    SELECT 'running_6a' AS search_name, * FROM named_instances
    WHERE contains(instance_type, '6a.') AND state = 'running'
    UNION ALL
    SELECT 'one_type', * FROM named_instances
    WHERE instance_type = 'm6a.2xlarge'
    UNION ALL
    SELECT 'benchmark_hosts', * FROM named_instances
    WHERE contains(name, 'benchmark') AND state IN ('pending', 'running')
)
SELECT search_name, instance_id, instance_type, state, availability_zone, name,
       cpu_options.core_count, cpu_options.threads_per_core
FROM found
