SELECT object_key,
       TRY(whole['Core(s) per socket'] * whole['Socket(s)'] * whole['Thread(s) per core']) AS vcpus,
       CASE WHEN regexp_matches(lower(field['Model name']), 'epyc 9\d\d\d') THEN 'Genoa'
            WHEN field['Model name'] ILIKE '%xeon%' THEN 'SapphireRapids'
            ELSE 'Unknown' END AS cpu_family,
       coalesce(array_to_string(list_sort(list_distinct(
           [substr(flag, strpos(flag, 'avx')) FOR flag IN string_split(field['Flags'], ' ') IF contains(flag, 'avx')]
       )), ','), '') AS avx_flags,
       coalesce([(2 * gb) || 'm' FOR gb IN [256, 128, 64, 32, 16] IF whole['Memory GB'] >= gb][1], '16m') AS dictionary
FROM report_fields
WHERE object_key LIKE '%/host.txt'
