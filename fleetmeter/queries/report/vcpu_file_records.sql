-- Every record of the handed-in files, and what becomes of it.
WITH records AS (
    SELECT file_path, line_no, missing_columns,
           map_from_entries(list((name, value)) FILTER (name IS NOT NULL)) AS raw,
           map_from_entries(list((name, trimmed)) FILTER (name IS NOT NULL)) AS clean,
           map_from_entries(list((name, number)) FILTER (name IS NOT NULL)) AS figure
    FROM export_lines
    JOIN vcpu_file_headers USING (file_path)
    LEFT JOIN csv_cells USING (file_path, line_no)
    WHERE line_no > 1 AND line_text != ''
    GROUP BY ALL
)
SELECT *,
       CASE WHEN missing_columns != '' THEN 'refused'
            WHEN coalesce(figure['vcpu_hours'], 0) <= 0 THEN 'dropped'
            WHEN trunc(figure['year']) BETWEEN 1000 AND 9999 AND trunc(figure['month']) BETWEEN 1 AND 12 THEN 'loaded'
            ELSE 'rejected' END AS fate
FROM records
