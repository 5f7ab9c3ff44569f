SELECT object_key, nullif(field['INSTANCE'], '') AS instance, nullif(field['REGION'], '') AS region,
       nullif(field['BASEOS'], '') AS base_os, nullif(field['KERNEL'], '') AS kernel, nullif(field['JVM'], '') AS jvm,
       nullif(field['GC'], '') AS gc, nullif(field['Heap'], '') AS heap,
       nullif(field['DISTRIB_DESCRIPTION'], '') AS distribution, whole['CPUS'] AS cpus, whole['MEM'] AS mem_gb,
       try_strptime(regexp_extract(field['DATE'], '^\d\d-\d\d-\d{4}_\d\d-\d\d$'), '%m-%d-%Y_%H-%M') AS started_at,
       try_strptime(regexp_extract(field['Benchmarks ended at'], '^\d\d-\d\d-\d{4}_\d\d-\d\d$'), '%m-%d-%Y_%H-%M')
           AS ended_at,
       coalesce(field['RESULTS'] LIKE '%/GROUP-%', false) AS grouped
FROM report_fields
WHERE object_key LIKE '%/INFO'
