WITH shown AS (
    SELECT *, 30 AS period_seconds FROM telemetry_publish_stream
    WHERE metric_name IN ('AverageMHz', 'Busy%', 'CPUFrequency')
    UNION ALL
    SELECT *, 1 FROM telemetry_publish_stream
    WHERE metric_name NOT IN ('Busy%', 'CPUFrequency')
)
SELECT instance_id, metric_name, period_seconds, time_bucket(to_seconds(period_seconds), ts) AS period_start,
       count(*) AS samples, avg(metric_value) AS average
FROM shown
GROUP BY ALL
