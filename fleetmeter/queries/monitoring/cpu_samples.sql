SELECT dimension_value AS instance_id, timezone('UTC', ts) AS ts, metric_value AS cpu
FROM metric_points
WHERE namespace = 'AWS/EC2' AND metric_name = 'CPUUtilization' AND dimension_name = 'InstanceId'
  AND metric_value IS NOT NULL
