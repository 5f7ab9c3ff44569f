SELECT region, availability_zone, instance_type, count(*) AS attempts, count(*) FILTER (failed) AS failures,
       failures / attempts AS failure_rate
FROM launch_attempts
GROUP BY region, availability_zone, instance_type
