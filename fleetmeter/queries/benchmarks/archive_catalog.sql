WITH named AS (
    SELECT size_bytes, unnest(regexp_extract(
        string_split(object_key, '/')[-1], '^([^_]+)_([^_]+)_(\d{8}_\d{6})\.zip$', ['instance', 'mode', 'stamp']))
    FROM bench_objects
), dated AS (
    SELECT *, try_strptime(stamp, '%Y%m%d_%H%M%S') AS made_at FROM named
)
SELECT instance, mode, count(*) AS archives, sum(size_bytes)::BIGINT AS total_bytes,
       min(made_at) AS first_at, max(made_at) AS last_at
FROM dated
WHERE made_at IS NOT NULL
GROUP BY ALL
