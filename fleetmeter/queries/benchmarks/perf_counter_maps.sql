-- Each counter report's values by event.
WITH maps AS (
    SELECT object_key, map_from_entries(list((event, counter_value::HUGEINT))) AS counter
    FROM perf_counter_parse
    GROUP BY ALL
)
SELECT object_key, counter
FROM bench_objects
LEFT JOIN maps USING (object_key)
WHERE object_key LIKE '%/perf.txt' AND content IS NOT NULL
