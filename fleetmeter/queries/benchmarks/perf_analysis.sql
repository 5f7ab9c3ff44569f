WITH widths AS (
    SELECT *,
           counter['fp_ops_retired_by_width.pack_512_uops_retired'] AS w512,
           counter['fp_ops_retired_by_width.pack_256_uops_retired'] AS w256,
           counter['fp_ops_retired_by_width.pack_128_uops_retired'] AS w128,
           counter['fp_ops_retired_by_width.scalar_uops_retired'] AS w1,
           w512 + w256 + w128 + w1 AS total
    FROM perf_counter_maps
)
SELECT object_key,
       (counter['instructions'] * 1000 // nullif(counter['cycles'], 0)) / 1e3 AS ipc,
       (counter['cache-misses'] * 10000 // nullif(counter['cache-references'], 0)) / 1e2 AS cache_miss_pct,
       (counter['branch-misses'] * 100000 // nullif(counter['branch-instructions'], 0)) / 1e3 AS branch_miss_pct,
       (counter['L1-dcache-load-misses'] * 10000 // nullif(counter['L1-dcache-loads'], 0)) / 1e2 AS l1_miss_pct,
       (counter['LLC-load-misses'] * 10000 // nullif(counter['LLC-loads'], 0)) / 1e2 AS llc_miss_pct,
       total::BIGINT AS total_fp_ops,
       (w512 * 10000 // nullif(total, 0)) / 1e2 AS pct_512,
       (w256 * 1000000 // nullif(total, 0)) / 1e4 AS pct_256,
       (w128 * 1000000 // nullif(total, 0)) / 1e4 AS pct_128,
       (w1 * 100000000 // nullif(total, 0)) / 1e6 AS pct_scalar
FROM widths
