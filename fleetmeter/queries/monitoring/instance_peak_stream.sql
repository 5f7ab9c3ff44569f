SELECT dimension_value AS instance_id, namespace, metric_name, timezone('UTC', ts)::DATE AS day,
       max(metric_value) AS peak, timezone('UTC', first(ts ORDER BY metric_value DESC, ts)) AS peak_at
FROM metric_points
WHERE dimension_name = 'InstanceId' AND metric_value IS NOT NULL
GROUP BY ALL
