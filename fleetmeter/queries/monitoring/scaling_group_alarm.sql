SELECT later.*, earlier.maximum AS previous_maximum
FROM capacity_breaches later
JOIN capacity_breaches earlier
    ON earlier.group_name = later.group_name AND earlier.period_start = later.period_start - INTERVAL 1 MINUTE
