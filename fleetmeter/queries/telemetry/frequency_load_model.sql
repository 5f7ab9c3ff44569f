WITH fitted AS (
    SELECT instance_id, regr_intercept(field[3], field[2]) AS intercept, regr_slope(field[3], field[2]) AS slope
    FROM probe_samples
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT field[2]) >= 2
)
SELECT instance_id, count(*) AS samples, intercept AS idle_mhz, intercept + 100 * slope AS full_load_mhz,
       sqrt(avg((field[3] - intercept - slope * field[2]) ** 2)) AS rmse
FROM probe_samples
JOIN fitted USING (instance_id)
GROUP BY instance_id, intercept, slope
