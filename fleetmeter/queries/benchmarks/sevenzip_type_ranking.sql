SELECT vcpus, instance_type,
       CASE WHEN regexp_matches(string_split(instance_type, '.')[1], '^a1$|[0-9][a-z]*g[a-z]*$') THEN 'ARM'
            WHEN regexp_matches(string_split(instance_type, '.')[1], '[0-9][a-z]*a[a-z]*$') THEN 'AMD'
            ELSE 'Intel' END AS arch,
       count(*) AS passes, (sum(compress_mips) // count(*))::BIGINT AS avg_compress,
       avg_compress / vcpus AS mips_per_vcpu,
       (rank() OVER (PARTITION BY vcpus ORDER BY avg_compress DESC))::INTEGER AS speed_rank
FROM sevenzip_runs
WHERE instance_type IS NOT NULL AND compress_mips IS NOT NULL AND vcpus > 0
GROUP BY vcpus, instance_type
