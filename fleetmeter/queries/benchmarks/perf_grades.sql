WITH scored AS (
    SELECT *, ['Poor', 'Fair', 'Good', 'Excellent'] AS grades FROM perf_analysis
)
SELECT object_key,
       grades[1 + (ipc >= 1.5)::INT + (ipc >= 2)::INT + (ipc >= 2.5)::INT] AS ipc_grade,
       grades[1 + (cache_miss_pct <= 10)::INT + (cache_miss_pct <= 5)::INT + (cache_miss_pct <= 3)::INT] AS cache_grade,
       grades[1 + (pct_512 >= 50)::INT + (pct_512 >= 80)::INT + (pct_512 >= 95)::INT] AS avx512_grade
FROM scored
