WITH candidates AS (
    SELECT *, unnest(['InsufficientInstanceCapacity', 'InsufficientCapacity']) AS error_code FROM api_logs
)
SELECT region, coalesce(event_name, 'application log') AS source, error_code, count(DISTINCT event_id) AS events,
       timezone('UTC', min(event_time)) AS first_at, timezone('UTC', max(event_time)) AS last_at
FROM candidates
WHERE contains(message, error_code)
GROUP BY ALL
