WITH parsed AS (
    SELECT object_key, place, unnest(regexp_extract(
        line, '^[[:space:]]*(\d[\d,]*|<not supported>|<not counted>)[[:space:]]+([^[:space:]]+)', ['reading', 'event']))
    FROM report_lines
    WHERE object_key LIKE '%/perf.txt'
)
SELECT object_key, event,
       TRY_CAST(regexp_extract(replace(arg_min(reading, place), ',', ''), '^\d{1,18}$') AS BIGINT) AS counter_value
FROM parsed
WHERE event != ''
GROUP BY ALL
