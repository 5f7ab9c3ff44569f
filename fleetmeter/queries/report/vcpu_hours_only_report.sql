WITH sums AS (
    SELECT cloud, year, month, sum(vcpu_hours) AS total,
           coalesce(sum(vcpu_hours) FILTER (arch = 'Intel'), 0) AS intel,
           coalesce(sum(vcpu_hours) FILTER (arch = 'AMD'), 0) AS amd,
           coalesce(sum(vcpu_hours) FILTER (arch = 'ARM'), 0) AS arm
    FROM vcpu_file_load
    JOIN vcpu_file_headers USING (file_path)
    WHERE NOT has_vcpus_column
    GROUP BY ALL
)
SELECT cloud, year, strftime(make_date(2000, sums.month, 1), '%b') AS month, 'Q' || ((sums.month + 2) // 3) AS quarter,
       round_even(intel, 0)::BIGINT AS intel_hours, round_even(amd, 0)::BIGINT AS amd_hours,
       round_even(arm, 0)::BIGINT AS arm_hours, round_even(total, 0)::BIGINT AS total_hours,
       amd / total AS amd_share, arm / total AS arm_share
FROM sums
