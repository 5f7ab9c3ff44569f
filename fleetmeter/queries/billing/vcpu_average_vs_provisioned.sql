SELECT year, month, arch,
       (24 * day(last_day(make_date(year, month, 1))))::INTEGER AS month_hours,
       sum(vcpu_hours) / month_hours AS average_vcpus,
       sum(vcpus)::BIGINT AS provisioned_vcpus,
       average_vcpus / nullif(provisioned_vcpus, 0) AS running_share
FROM aws_vcpu_export
WHERE vcpu_hours > 0
GROUP BY year, month, arch
