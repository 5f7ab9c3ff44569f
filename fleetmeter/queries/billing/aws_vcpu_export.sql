WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, month, region, family, resource_id ORDER BY vcpu DESC) AS place
    FROM ec2_year_charges
    WHERE qualifies
)
SELECT 'AWS' AS cloud, year, month, region, arch, family,
       sum(hours * vcpu) AS vcpu_hours, round(sum(vcpu) FILTER (place = 1))::BIGINT AS vcpus
FROM ranked
GROUP BY ALL
