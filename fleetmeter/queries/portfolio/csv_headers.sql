-- The columns of each file. Of equal names the first counts.
SELECT file_path, value AS name, min(place) AS place
FROM csv_fields
WHERE line_no = 1
GROUP BY ALL
