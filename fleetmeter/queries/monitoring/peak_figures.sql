-- Every instance's peak figures over the last day, and over the last five whole days.
WITH spans (span, first_at, last_at) AS (
    VALUES ('last day', TIMESTAMPTZ '2026-02-09 12:00:00+00', TIMESTAMPTZ '2026-02-10 12:00:00+00'),
           ('whole days', TIMESTAMPTZ '2026-02-05 00:00:00+00', TIMESTAMPTZ '2026-02-09 23:59:59.999999+00')
), peaks AS (
    SELECT span, dimension_value AS instance_id, metric_name AS metric, max(metric_value) AS peak
    FROM metric_points
    JOIN spans ON ts BETWEEN first_at AND last_at
    WHERE dimension_name = 'InstanceId'
      AND namespace = CASE WHEN starts_with(metric_name, 'mem_') THEN 'CWAgent' ELSE 'AWS/EC2' END
    GROUP BY ALL
), listed AS (
    SELECT *, unnest(['last day', 'whole days']) AS span FROM named_instances
)
SELECT span, instance_id AS uuid, 'AWS' AS cloud_csp, instance_type, region,
       coalesce(sum(peak) FILTER (metric = 'CPUUtilization'), 0) AS max_cpu_pct,
       CASE WHEN sum(peak) FILTER (metric = 'mem_used') != 0
            THEN sum(peak) FILTER (metric SIMILAR TO 'mem_(used|cached|buffered|slab)') / 2 ** 30
            ELSE 0 END AS max_mem_gb,
       coalesce(sum(peak) FILTER (metric SIMILAR TO 'Network(In|Out)'), 0) * 8 / 60000000 AS max_net_mbps,
       coalesce(sum(peak) FILTER (metric SIMILAR TO '(EBS|Disk)(Read|Write)Bytes'), 0) / (60 * 2 ** 20) AS max_disk_mbs,
       round_even(coalesce(sum(peak) FILTER (metric SIMILAR TO '(EBS|Disk)(Read|Write)Ops'), 0) / 60, 0)::BIGINT
           AS max_iops,
       count(*) FILTER (metric = 'mem_used' AND peak != 0) > 0 AS reports_memory
FROM listed
LEFT JOIN peaks USING (span, instance_id)
GROUP BY ALL
