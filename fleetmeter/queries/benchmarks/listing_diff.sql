WITH surplus AS (
    SELECT left(object_key, -10) AS run_folder, line AS entry FROM report_lines WHERE object_key LIKE '%/after.lst'
    EXCEPT ALL
    SELECT left(object_key, -11), line FROM report_lines WHERE object_key LIKE '%/before.lst'
)
SELECT run_folder, entry, count(*) AS new_count FROM surplus WHERE entry != '' GROUP BY ALL
