-- Each run's table, summarised directly from the raw samples.
WITH runs AS (
    SELECT unnest(['2026-02-10 12:00', '2026-02-25 10:00', '2026-04-14 10:00', '2027-05-11 10:00'])::TIMESTAMP AS run_at
), tiered AS (
    SELECT *, timezone('UTC', ts) AS time,
           CASE WHEN time >= run_at - INTERVAL 3 HOUR THEN 1 WHEN time >= run_at - INTERVAL 15 DAY THEN 60
                WHEN time >= run_at - INTERVAL 63 DAY THEN 300 WHEN time >= run_at - INTERVAL 455 DAY THEN 3600
           END AS period_seconds
    FROM metric_points, runs
    WHERE metric_value IS NOT NULL
)
SELECT run_at, namespace, metric_name, dimension_name, dimension_value,
       time_bucket(to_seconds(period_seconds), time) AS period_start, period_seconds,
       count(*) AS samples, avg(metric_value) AS average, max(metric_value) AS maximum
FROM tiered
WHERE period_seconds IS NOT NULL
GROUP BY ALL
