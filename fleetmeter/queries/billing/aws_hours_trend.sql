SELECT year, month, 'instance_type' AS dimension, instance_type AS item, arch, sum(coalesce(hours, 0)) AS hours
FROM ec2_year_charges
GROUP BY ALL
UNION ALL
SELECT year, month, 'region', region, NULL, sum(coalesce(hours, 0))
FROM ec2_year_charges
GROUP BY year, month, region
