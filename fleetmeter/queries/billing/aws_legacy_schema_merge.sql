WITH per_file AS (
    SELECT header.name, header.file_path, header.file_path[17:20] || '-' || header.file_path[28:29] AS period,
           count(cell.value) AS records, count(nullif(cell.value, '')) AS filled
    FROM csv_headers header
    LEFT JOIN csv_cells cell ON cell.file_path = header.file_path AND cell.name = header.name
    WHERE regexp_matches(header.file_path, '^aws_legacy/year=\d{4}/month=\d\d/')
    GROUP BY ALL
)
SELECT name AS column_name, count(*) AS files, sum(records)::BIGINT AS records, sum(filled)::BIGINT AS filled,
       min(period) AS first_period, max(period) AS last_period
FROM per_file
GROUP BY name
