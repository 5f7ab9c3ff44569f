WITH changes AS (
    SELECT year, month, region, family,
           CASE WHEN min(delivered_at) >= TIMESTAMPTZ '2026-01-15 00:00:00+00' THEN 'inserted'
                WHEN max(delivered_at) < TIMESTAMPTZ '2026-01-15 00:00:00+00' THEN 'unchanged'
                ELSE 'updated' END AS change_kind
    FROM ec2_year_charges
    WHERE qualifies
    GROUP BY ALL
)
SELECT figures.*, change_kind
FROM aws_vcpu_export figures
JOIN changes ON changes.year = figures.year AND changes.month = figures.month
    AND changes.region IS NOT DISTINCT FROM figures.region AND changes.family IS NOT DISTINCT FROM figures.family
