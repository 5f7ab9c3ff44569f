WITH stated AS (
    SELECT *,
           coalesce([item FOR item IN json_extract(details, ['$.VCPUs', '$.vCPUs'])
                          IF item::VARCHAR NOT IN ('null', '""', '0', '0.0')][1], details -> '$.vCpus') AS given
    FROM azure_details
), counted AS (
    SELECT stated.*,
           coalesce(
               CASE WHEN json_type(given) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         OR regexp_full_match(given ->> '$', '[[:space:]]*[+-]?\d+[[:space:]]*')
                    THEN TRY_CAST(trunc(TRY_CAST(given ->> '$' AS DOUBLE)) AS BIGINT) END,
               known.vcpus) AS vcpus
    FROM stated
    LEFT JOIN azure_size_lookup known USING (size)
), judged AS (
    SELECT *,
           CASE WHEN not_vm THEN 'not_vm'
                WHEN year IS NULL THEN 'bad_date'
                WHEN coalesce(hours, 0) <= 0 THEN 'no_quantity'
                WHEN coalesce(vcpus, 0) = 0 THEN 'no_vcpus'
                ELSE 'used' END AS outcome
    FROM counted
)
SELECT file_path, line_no, outcome, year, month, hours, size, vcpus FROM judged WHERE outcome = 'used'
UNION ALL BY NAME
SELECT file_path, line_no, outcome FROM judged WHERE outcome != 'used'
