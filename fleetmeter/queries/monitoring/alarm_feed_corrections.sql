WITH rules (alarm, namespace, metric_name, dimension_name, length, threshold) AS (
    VALUES ('memory', 'CWAgent', 'mem_used_percent', 'InstanceId', INTERVAL 5 MINUTE, 80),
           ('scaling_group', 'AWS/AutoScaling', 'GroupTerminatingCapacity', 'AutoScalingGroupName',
            INTERVAL 1 MINUTE, 0)
), waits (lateness_seconds) AS (
    -- Null stands for hindsight.
    VALUES (0), (60), (600), (3600), (NULL)
), samples AS (
    SELECT *, time_bucket(length, timezone('UTC', ts)) + length AS period_end
    FROM metric_points
    JOIN rules USING (namespace, metric_name, dimension_name)
), breaching AS (
    SELECT lateness_seconds, alarm, dimension_value AS subject, length, period_end
    FROM samples
    JOIN waits ON lateness_seconds IS NULL OR timezone('UTC', received_at) < period_end + to_seconds(lateness_seconds)
    GROUP BY lateness_seconds, alarm, subject, length, period_end, threshold
    HAVING if(alarm = 'memory', avg(metric_value), max(metric_value)) > threshold
), alarming AS (
    FROM breaching INTERSECT SELECT * REPLACE (period_end + length AS period_end) FROM breaching
), following AS (
    SELECT * REPLACE (period_end + length AS period_end) FROM alarming
), changes AS (
    SELECT *, 'ALARM' AS new_state, true AS seen FROM (FROM alarming EXCEPT FROM following)
    UNION ALL
    SELECT *, 'OK', true FROM (FROM following EXCEPT FROM alarming)
), published AS (
    FROM changes WHERE lateness_seconds IS NOT NULL
), hindsight AS (
    SELECT waits.lateness_seconds, changes.* EXCLUDE (lateness_seconds)
    FROM changes
    JOIN waits ON changes.lateness_seconds IS NULL AND waits.lateness_seconds IS NOT NULL
)
SELECT lateness_seconds, alarm, subject, period_end AS changed_at, new_state,
       CASE WHEN hindsight.seen IS NULL THEN 'spurious' WHEN published.seen THEN 'confirmed' ELSE 'missed' END verdict
FROM published
FULL JOIN hindsight USING (lateness_seconds, alarm, subject, period_end, new_state)
WHERE period_end + to_seconds(lateness_seconds)
      <= (SELECT timezone('UTC', max(least(ts, received_at))) FROM metric_points)
