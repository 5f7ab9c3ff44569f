SELECT object_key, run_no, nullif(field['Instance Type'], '') AS instance_type, whole['vCPUs'] AS vcpus,
       total.rating AS compress_mips, mean.rating AS decompress_mips
FROM sevenzip_ratings total
JOIN report_fields USING (object_key)
LEFT JOIN (SELECT * FROM sevenzip_ratings WHERE label = 'Avr:') mean USING (object_key, run_no)
WHERE total.label = 'Tot:'
