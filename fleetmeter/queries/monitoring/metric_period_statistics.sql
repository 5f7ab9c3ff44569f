SELECT namespace, metric_name, dimension_name, dimension_value,
       time_bucket(INTERVAL 5 MINUTE, timezone('UTC', ts)) AS period_start,
       count(*) AS samples, avg(metric_value) AS average, max(metric_value) AS maximum
FROM metric_points
WHERE metric_value IS NOT NULL
  AND ts >= TIMESTAMPTZ '2026-02-10 11:00:00+00' AND ts < TIMESTAMPTZ '2026-02-10 12:00:00+00'
GROUP BY ALL
