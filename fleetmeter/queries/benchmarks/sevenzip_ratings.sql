-- The rating on every Tot: and Avr: line, numbered within its log and label.
SELECT object_key, line[1:4] AS label,
       (row_number() OVER (PARTITION BY object_key, line[1:4] ORDER BY place))::INTEGER AS run_no,
       TRY_CAST(regexp_extract(words[CASE label WHEN 'Tot:' THEN 4 ELSE 10 END], '^\d{1,18}$') AS BIGINT) AS rating
FROM report_lines
WHERE object_key LIKE '%/7zip.txt' AND line[1:4] IN ('Tot:', 'Avr:')
