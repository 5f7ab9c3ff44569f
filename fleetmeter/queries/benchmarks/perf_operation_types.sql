WITH operations AS (
    SELECT object_key, counter['fp_ops_retired_by_type.vector_mac'] AS fused,
           counter['fp_ops_retired_by_type.vector_mul'] AS products,
           counter['fp_ops_retired_by_type.vector_add'] AS sums
    FROM perf_counter_maps
)
SELECT object_key, fused::BIGINT AS multiply_add_ops, products::BIGINT AS multiply_ops, sums::BIGINT AS add_ops,
       (fused * 10000 // nullif(fused + products + sums, 0)) / 1e2 AS fused_pct
FROM operations
