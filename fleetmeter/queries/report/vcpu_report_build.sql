WITH sheets AS (
    SELECT 'Account-Monthly' AS sheet, count(*) AS sheet_rows FROM vcpu_account_monthly
    UNION ALL SELECT 'Region-Monthly', count(*) FROM vcpu_region_monthly
    UNION ALL SELECT 'Account-Quarterly', count(*) FROM vcpu_account_quarterly
    UNION ALL SELECT 'Region-Quarterly', count(*) FROM vcpu_region_quarterly
    UNION ALL SELECT 'Family-Detail', count(*) FROM vcpu_family_detail
)
SELECT sheet, sheet_rows,
       (SELECT count(*) FROM vcpu_file_load) AS input_rows,
       (SELECT count(DISTINCT cloud) FROM vcpu_file_load) AS clouds,
       (SELECT strftime(min(make_date(year, month, 1)), '%Y-%m') FROM vcpu_file_load) AS first_month,
       (SELECT strftime(max(make_date(year, month, 1)), '%Y-%m') FROM vcpu_file_load) AS last_month
FROM sheets
