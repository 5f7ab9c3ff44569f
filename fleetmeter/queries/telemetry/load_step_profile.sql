SELECT coalesce(instance_type, 'unknown') AS instance_type,
       [step FOR step IN range(11) IF floor(max_cpus * step / 10) = hogs][1]::INTEGER AS load_step,
       count(*) AS samples, avg(field[2]) AS avg_busy_pct, avg(field[3]) AS avg_busy_mhz, avg(field[6]) AS avg_c2_pct
FROM probe_samples
LEFT JOIN ec2_instances USING (instance_id)
WHERE load_step IS NOT NULL
GROUP BY ALL
