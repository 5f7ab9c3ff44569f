WITH runs AS (
    SELECT object_key,
           TRY_CAST(regexp_extract(field['Matrix size'], '^(\d{1,18})([[:space:]]|$)', 1) AS BIGINT) AS n,
           TRY_CAST(regexp_extract(field['Total iterations'], '^(\d{1,18})([[:space:]]|$)', 1) AS BIGINT) AS iterations,
           TRY_CAST(regexp_extract(field['Actual duration'], '^(\d{1,18})([[:space:]]|$)', 1) AS BIGINT) AS duration,
           regexp_extract(field['Validation'], '[^[:space:]]*$') AS checked
    FROM report_fields
    WHERE object_key LIKE '%/dgemm.txt'
)
SELECT object_key, n AS matrix_size, iterations, CASE duration WHEN 0 THEN 1 ELSE duration END AS elapsed_seconds,
       2 * n::DOUBLE * n * n * iterations / elapsed_seconds / 1e9 AS gflops,
       iterations / elapsed_seconds AS iterations_per_second,
       TRY_CAST(8 * n::HUGEINT * n AS BIGINT) AS matrix_bytes,
       CASE WHEN checked IS NULL OR n IS NULL THEN NULL
            WHEN regexp_full_match(checked, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND trunc(TRY_CAST(checked AS DOUBLE)) = 2 * n THEN 'PASS'
            ELSE 'FAIL' END AS verdict
FROM runs
