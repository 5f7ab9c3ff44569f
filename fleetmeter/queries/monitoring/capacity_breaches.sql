-- The minutes in which a scaling group was terminating capacity.
SELECT dimension_value AS group_name, date_trunc('minute', timezone('UTC', ts)) AS period_start,
       max(metric_value) AS maximum
FROM metric_points
WHERE namespace = 'AWS/AutoScaling' AND metric_name = 'GroupTerminatingCapacity'
  AND dimension_name = 'AutoScalingGroupName' AND metric_value > 0
GROUP BY ALL
