-- The report's figures at all four grains. A null region stands for the account, a null month for the quarter.
WITH months AS (
    SELECT cloud, region, year, 'Q' || ((month + 2) // 3) AS quarter, month, arch,
           sum(vcpu_hours) AS hours, sum(vcpus) AS vcpus
    FROM vcpu_file_load
    GROUP BY cloud, year, month, arch, ROLLUP (region)
), periods AS (
    SELECT cloud, region, year, quarter, month, arch, sum(hours) AS hours, coalesce(max(vcpus), 0) AS vcpus,
           (SELECT count(vcpus) > 0 FROM months) AS has_vcpus
    FROM months
    GROUP BY cloud, region, year, quarter, arch, ROLLUP (month)
), weighed AS (
    SELECT * REPLACE (CASE WHEN has_vcpus THEN vcpus END AS vcpus),
           CASE WHEN has_vcpus THEN vcpus ELSE hours END AS weight,
           (arch = 'Intel')::INTEGER AS intel, (arch = 'AMD')::INTEGER AS amd, (arch = 'ARM')::INTEGER AS arm
    FROM periods
)
SELECT cloud, region, year, strftime(make_date(2000, month, 1), '%b') AS month, quarter,
       round_even(sum(intel * hours), 0)::BIGINT AS intel_hours,
       round_even(sum(amd * hours), 0)::BIGINT AS amd_hours,
       round_even(sum(arm * hours), 0)::BIGINT AS arm_hours,
       round_even(sum(hours), 0)::BIGINT AS total_hours,
       round_even(sum(intel * vcpus), 0)::BIGINT AS intel_vcpus,
       round_even(sum(amd * vcpus), 0)::BIGINT AS amd_vcpus,
       round_even(sum(arm * vcpus), 0)::BIGINT AS arm_vcpus,
       round_even(sum(vcpus), 0)::BIGINT AS total_vcpus,
       coalesce(sum(amd * weight) / nullif(sum(weight), 0), 0) AS amd_share,
       coalesce(sum(arm * weight) / nullif(sum(weight), 0), 0) AS arm_share
FROM weighed
GROUP BY ALL
