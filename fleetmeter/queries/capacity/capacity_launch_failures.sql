SELECT event_id, timezone('UTC', event_time) AS event_time, message
FROM api_logs
WHERE event_name = 'RunInstances' AND contains(message, 'InsufficientInstanceCapacity')
  AND regexp_matches(message, 'm6a|c6a|r6a|m7a|c7a|r7a')
