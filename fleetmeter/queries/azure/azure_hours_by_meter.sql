SELECT region, meter, sum(hours) AS hours, count(*) AS records
FROM azure_records
WHERE category = 'Virtual Machines' AND year = 2026 AND month = 1
GROUP BY ALL
