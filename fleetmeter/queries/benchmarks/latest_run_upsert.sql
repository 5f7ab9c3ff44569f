SELECT instance, object_key, ended_at, jvm, gc, heap
FROM run_info_table
WHERE instance IS NOT NULL AND ended_at IS NOT NULL AND NOT grouped
QUALIFY row_number() OVER (PARTITION BY instance ORDER BY ended_at DESC, object_key DESC) = 1
