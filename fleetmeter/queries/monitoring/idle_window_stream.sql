WITH windows AS (
    SELECT instance_id, cpu, time_bucket(INTERVAL 30 MINUTE, ts) AS half_hour,
           unnest(generate_series(half_hour - INTERVAL 90 MINUTE, half_hour, INTERVAL 30 MINUTE)) AS window_start
    FROM cpu_samples
)
SELECT instance_id, window_start, count(*) AS samples, max(cpu) AS max_cpu_pct
FROM windows
GROUP BY ALL
HAVING count(DISTINCT half_hour) = 4 AND max(cpu) <= 2
