WITH details AS (
    SELECT DISTINCT event_id, CASE WHEN json_valid(message) THEN message END AS body FROM api_logs
), outcomes AS (
    SELECT *, body->>'$.recipientAccountId' AS account, (body->>'$.errorCode') IS NULL AS succeeded
    FROM launch_attempts
    JOIN details USING (event_id)
), recoveries AS (
    SELECT *,
           (SELECT min(later.event_time)
            FROM outcomes later
            WHERE later.succeeded AND later.event_time > failure.event_time AND later.region = failure.region
              AND later.instance_type = failure.instance_type
              AND later.availability_zone IS NOT DISTINCT FROM failure.availability_zone) AS recovered_at
    FROM outcomes failure
    WHERE failed
)
SELECT region, availability_zone, instance_type, min(event_time) AS started_at, max(event_time) AS last_failure_at,
       count(*) AS failures, count(DISTINCT account) AS accounts, recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS wait_seconds
FROM recoveries
GROUP BY region, availability_zone, instance_type, recovered_at
