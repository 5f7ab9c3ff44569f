SELECT time_bucket(INTERVAL 30 MINUTE, timezone('UTC', event_time)) AS bin_start, count(*) AS error_count
FROM api_logs
WHERE contains(message, 'InsufficientInstanceCapacity')
  AND event_time BETWEEN TIMESTAMPTZ '2026-02-10 11:00:00+00' AND TIMESTAMPTZ '2026-02-10 12:00:00+00'
GROUP BY ALL
