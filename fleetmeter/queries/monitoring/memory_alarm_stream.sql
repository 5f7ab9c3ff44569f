WITH streaks AS (
    SELECT *, epoch(period_start) - 300 * row_number() OVER (PARTITION BY instance_id ORDER BY period_start) AS streak
    FROM memory_breaches
)
SELECT instance_id, min(period_start) + INTERVAL 10 MINUTE AS alarm_at,
       max(period_start) + INTERVAL 5 MINUTE AS last_breach_end, count(*) AS periods, max(average) AS worst_average
FROM streaks
GROUP BY instance_id, streak
HAVING count(*) >= 2
