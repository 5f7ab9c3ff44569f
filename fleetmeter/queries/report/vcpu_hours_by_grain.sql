WITH named AS (
    SELECT * REPLACE (strftime(make_date(2000, month, 1), '%b') AS month), 'Q' || ((month + 2) // 3) AS quarter
    FROM vcpu_file_load
), grains (grain_id, grain, by_region, by_month, by_family) AS (
    VALUES (33, 'account_monthly', false, true, false), (1, 'region_monthly', true, true, false),
           (37, 'account_quarterly', false, false, false), (5, 'region_quarterly', true, false, false),
           (0, 'family_detail', true, true, true)
)
SELECT grain_id::BIGINT AS grain_id, grain, cloud, if(by_region, region, NULL) AS region, year, quarter,
       if(by_month, month, NULL) AS month, arch, if(by_family, family, NULL) AS family,
       round_even(sum(vcpu_hours), 0)::BIGINT AS vcpu_hours
FROM named, grains
GROUP BY ALL
