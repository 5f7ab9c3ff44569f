SELECT instance_id, instance_type, region, name, max_cpu_pct,
       CASE WHEN [tag.value FOR tag IN tags IF tag.key = 'AutoStop'][1] = 'true' THEN 'stop' ELSE 'notify' END AS action
FROM named_instances
JOIN idle_window_stream USING (instance_id)
WHERE state = 'running' AND window_start = TIMESTAMP '2026-02-10 10:00:00'
