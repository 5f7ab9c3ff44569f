WITH votes AS (
    SELECT product_instance_type AS name, product_vcpu::BIGINT AS vcpus, count(*) AS votes
    FROM aws_usage
    WHERE product_instance_type != '' AND regexp_full_match(product_vcpu, '[0-9]{1,18}')
    GROUP BY ALL
), sizes AS (
    SELECT name, first(vcpus ORDER BY votes DESC, vcpus DESC) AS vcpus FROM votes WHERE vcpus > 0 GROUP BY name
), loads AS (
    SELECT dimension_value AS instance_id,
           max(metric_value) FILTER (namespace = 'AWS/EC2' AND metric_name = 'CPUUtilization') AS max_cpu_pct,
           max(metric_value) FILTER (namespace = 'CWAgent' AND metric_name = 'mem_used_percent') AS max_mem_pct
    FROM metric_points
    WHERE dimension_name = 'InstanceId'
      AND timezone('UTC', ts) BETWEEN TIMESTAMP '2026-02-05 12:00:00' AND TIMESTAMP '2026-02-10 12:00:00'
    GROUP BY ALL
), measured AS (
    SELECT instance_id, instance_type, vcpus, max_cpu_pct, max_mem_pct,
           vcpus IS NOT NULL AND max_cpu_pct IS NOT NULL AND max_mem_pct IS NOT NULL AS known
    FROM ec2_instances
    LEFT JOIN loads USING (instance_id)
    LEFT JOIN sizes ON name = instance_type
    WHERE state = 'running'
)
SELECT measured.* EXCLUDE (known),
       CASE WHEN NOT known THEN 'unknown' WHEN fit.name IS NULL THEN 'no_fit'
            WHEN fit.vcpus < measured.vcpus THEN 'downsize' WHEN fit.vcpus > measured.vcpus THEN 'upsize'
            ELSE 'keep' END AS action,
       fit.name AS recommended_type, fit.vcpus AS recommended_vcpus
FROM measured
LEFT JOIN sizes fit
    ON known AND split_part(fit.name, '.', 1) = split_part(instance_type, '.', 1)
   AND 80 * fit.vcpus::DOUBLE >= measured.vcpus * greatest(max_cpu_pct, max_mem_pct)
QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY fit.vcpus, fit.name != instance_type, fit.name) = 1
