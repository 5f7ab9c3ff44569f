WITH vendors AS (
    SELECT cloud, region, year * 12 + month AS x, arch, vcpu_hours, unnest(['Intel', 'AMD', 'ARM']) AS vendor
    FROM vcpu_file_load
), shares AS (
    SELECT cloud, region, vendor, x, coalesce(sum(vcpu_hours) FILTER (arch = vendor), 0) / sum(vcpu_hours) AS y
    FROM vendors
    GROUP BY ALL
), fitted AS (
    SELECT cloud, region, vendor, count(*) AS points, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
           unnest(range(max(x) + 1, max(x) + 4)) AS ahead
    FROM shares
    GROUP BY cloud, region, vendor
    HAVING count(*) >= 6
)
SELECT cloud, region, vendor AS arch, ((ahead - 1) // 12)::INTEGER AS year, ((ahead - 1) % 12 + 1)::INTEGER AS month,
       points::INTEGER AS months_fitted, least(1, greatest(0, intercept + slope * ahead)) AS forecast_share
FROM fitted
