SELECT year, month, coalesce(nullif(subcategory, ''), 'unknown') AS series, sum(hours) AS hours
FROM azure_records
WHERE category = 'Virtual Machines' AND year * 100 + month BETWEEN 202502 AND 202601 AND hours IS NOT NULL
GROUP BY ALL
