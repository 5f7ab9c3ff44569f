-- The five-minute periods in which an instance's mean memory use was above 80 per cent.
SELECT dimension_value AS instance_id, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', ts)) AS period_start,
       avg(metric_value) AS average
FROM metric_points
WHERE namespace = 'CWAgent' AND metric_name = 'mem_used_percent' AND dimension_name = 'InstanceId'
GROUP BY ALL
HAVING average > 80
