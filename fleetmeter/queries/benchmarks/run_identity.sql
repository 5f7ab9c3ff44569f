WITH hosts AS (
    SELECT *, coalesce(field['Instance type'], '') AS instance_type
    FROM report_fields
    WHERE object_key LIKE '%/host.txt'
)
SELECT object_key, regexp_replace(instance_type, '\.', '-') AS instance,
       coalesce(string_split(instance_type, '.')[2], instance_type) AS size,
       CASE WHEN regexp_matches(size, 'metal|48xlarge|32xlarge') THEN '96g'
            WHEN regexp_matches(size, '24xlarge|16xlarge') THEN '64g'
            WHEN regexp_matches(size, '12xlarge|8xlarge') THEN '32g'
            WHEN contains(size, '4xlarge') THEN '16g'
            WHEN contains(size, '2xlarge') THEN '8g'
            WHEN contains(size, 'xlarge') THEN '4g'
            WHEN contains(size, 'large') THEN '2g'
            WHEN contains(size, 'medium') THEN '250m'
            ELSE (coalesce(whole['Memory GB'], 0) // 2) || 'g' END AS heap,
       replace(coalesce(field['Kernel'], ''), '.', '') AS kernel,
       concat('OpenJDK', string_split(field['Java'], '.')[1]) AS jvm,
       concat(instance, '-', field['Codename'], '-', kernel, '-', jvm, '-G1GC-', heap, '-',
              strftime(timezone('UTC', last_modified), '%m-%d-%Y'), '_', floor(epoch(last_modified))::BIGINT) AS run_id
FROM hosts
