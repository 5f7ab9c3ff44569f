WITH exported AS (
    SELECT * FROM aws_vcpu_export UNION ALL SELECT * FROM gcp_vcpu_export UNION ALL SELECT * FROM azure_vcpu_export
), weighed AS (
    SELECT cloud, year, month, vcpu_hours AS hours,
           CASE WHEN count(vcpus) OVER () > 0 THEN coalesce(vcpus, 0) END AS counted,
           (arch = 'Intel')::INTEGER AS intel, (arch = 'AMD')::INTEGER AS amd, (arch = 'ARM')::INTEGER AS arm
    FROM exported
    WHERE vcpu_hours > 0
)
SELECT cloud, year, month,
       sum(intel * hours) AS intel_hours, sum(amd * hours) AS amd_hours,
       sum(arm * hours) AS arm_hours, sum(hours) AS total_hours,
       sum(intel * counted)::BIGINT AS intel_vcpus, sum(amd * counted)::BIGINT AS amd_vcpus,
       sum(arm * counted)::BIGINT AS arm_vcpus, sum(counted)::BIGINT AS total_vcpus,
       coalesce(coalesce(amd_vcpus, amd_hours) / nullif(coalesce(total_vcpus, total_hours), 0), 0) AS amd_share,
       coalesce(coalesce(arm_vcpus, arm_hours) / nullif(coalesce(total_vcpus, total_hours), 0), 0) AS arm_share
FROM weighed
GROUP BY cloud, year, month
