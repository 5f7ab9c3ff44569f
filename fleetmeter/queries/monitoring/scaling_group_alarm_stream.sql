WITH streaks AS (
    SELECT *, epoch(period_start) - 60 * row_number() OVER (PARTITION BY group_name ORDER BY period_start) AS streak
    FROM capacity_breaches
)
SELECT group_name, min(period_start) + INTERVAL 2 MINUTE AS alarm_at,
       max(period_start) + INTERVAL 1 MINUTE AS last_breach_end, count(*) AS periods, max(maximum) AS worst_maximum
FROM streaks
GROUP BY group_name, streak
HAVING count(*) >= 2
