WITH sums AS (
    SELECT cloud, region, year, month, arch, family, sum(vcpu_hours) AS hours, sum(vcpus) AS vcpus
    FROM vcpu_file_load
    GROUP BY ALL
)
SELECT cloud, region, year, strftime(make_date(2000, sums.month, 1), '%b') AS month,
       'Q' || ((sums.month + 2) // 3) AS quarter, arch, family, round_even(hours, 0)::BIGINT AS vcpu_hours,
       CASE WHEN count(vcpus) OVER () > 0 THEN round_even(coalesce(vcpus, 0), 0)::BIGINT END AS vcpus
FROM sums
