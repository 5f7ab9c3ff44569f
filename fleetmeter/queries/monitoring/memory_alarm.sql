SELECT later.*, earlier.average AS previous_average
FROM memory_breaches later
JOIN memory_breaches earlier
    ON earlier.instance_id = later.instance_id AND earlier.period_start = later.period_start - INTERVAL 5 MINUTE
