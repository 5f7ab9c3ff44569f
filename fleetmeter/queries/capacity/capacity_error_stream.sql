SELECT region, time_bucket(INTERVAL 30 MINUTE, timezone('UTC', event_time)) AS bin_start,
       count(DISTINCT event_id) AS error_count
FROM api_logs
WHERE contains(message, 'InsufficientInstanceCapacity')
GROUP BY ALL
