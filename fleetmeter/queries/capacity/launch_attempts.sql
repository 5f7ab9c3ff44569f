-- Every launch request once.
WITH events AS (
    SELECT DISTINCT event_id, timezone('UTC', event_time) AS event_time, region,
           CASE WHEN json_valid(message) THEN message END AS body
    FROM api_logs
    WHERE event_name = 'RunInstances'
)
SELECT event_id, event_time, region,
       body->>'$.requestParameters.availabilityZone' AS availability_zone,
       body->>'$.requestParameters.instanceType' AS instance_type,
       contains(coalesce(body->>'$.errorCode', ''), 'InsufficientInstanceCapacity') AS failed
FROM events
WHERE instance_type IS NOT NULL
