WITH billed AS (
    SELECT resource_id AS instance_id, sum(hours) AS hours
    FROM ec2_year_charges
    WHERE qualifies AND year = 2026 AND month = 1
    GROUP BY ALL
), changes AS (
    SELECT account_id, split_part(advice.instance_type, '.', 1) AS family, action, coalesce(hours, 0) AS hours,
           CASE action WHEN 'downsize' THEN vcpus - recommended_vcpus ELSE 0 END AS freed,
           CASE action WHEN 'upsize' THEN recommended_vcpus - vcpus ELSE 0 END AS added
    FROM instance_rightsizing advice
    JOIN ec2_instances USING (instance_id)
    LEFT JOIN billed USING (instance_id)
)
SELECT account_id, family, count(*) AS instances, count(*) FILTER (action = 'downsize') AS downsized,
       count(*) FILTER (action = 'upsize') AS upsized, count(*) FILTER (action IN ('unknown', 'no_fit')) AS undecided,
       sum(freed)::BIGINT AS freed_vcpus, sum(added)::BIGINT AS added_vcpus, freed_vcpus - added_vcpus AS net_vcpus,
       sum(freed * hours) AS freed_vcpu_hours, sum(added * hours) AS added_vcpu_hours,
       freed_vcpu_hours - added_vcpu_hours AS net_vcpu_hours
FROM changes
GROUP BY account_id, family
