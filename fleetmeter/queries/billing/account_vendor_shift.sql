WITH machines AS (
    SELECT account_id, year, region, arch, family, resource_id, max(vcpu) AS vcpu
    FROM ec2_year_charges
    WHERE qualifies AND month IN (1, 2)
    GROUP BY ALL
), families AS (
    SELECT account_id, year, region, arch, family, round(sum(vcpu)) AS vcpus FROM machines GROUP BY ALL
), vendors AS (
    SELECT account_id, arch,
           coalesce(sum(vcpus) FILTER (year = 2025), 0)::BIGINT AS first_vcpus,
           coalesce(sum(vcpus) FILTER (year = 2026), 0)::BIGINT AS last_vcpus
    FROM families
    GROUP BY ALL
)
SELECT *,
       first_vcpus / nullif(sum(first_vcpus) OVER (PARTITION BY account_id), 0) AS first_share,
       last_vcpus / nullif(sum(last_vcpus) OVER (PARTITION BY account_id), 0) AS last_share,
       last_vcpus - first_vcpus AS vcpus_change
FROM vendors
