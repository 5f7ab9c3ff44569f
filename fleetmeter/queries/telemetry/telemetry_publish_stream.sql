SELECT instance_id, ts,
       unnest(['AverageMHz', 'Busy%', 'CPUFrequency', 'POLL_Percent', 'C1_Percent', 'C2_Percent', 'ActiveCPUHogs'])
           AS metric_name,
       unnest(list_append(field, hogs)) AS metric_value,
       unnest(['None', 'Percent', 'None', 'Percent', 'Percent', 'Percent', 'Count']) AS unit
FROM probe_samples
