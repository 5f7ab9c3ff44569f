-- The exact figures that instance_counts_approx estimates.
WITH periods AS (
    SELECT coalesce(nullif(region, ''), 'unknown') AS region, resource_id,
           unnest([printf('%d-%02d', year, month), printf('%d-Q%d', year, (month + 2) // 3), 'all']) AS period
    FROM ec2_year_charges
    WHERE qualifies AND resource_id != ''
)
SELECT region, period, count(*) AS line_items, count(DISTINCT resource_id) AS instances FROM periods GROUP BY ALL
