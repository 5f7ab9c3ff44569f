-- Every field of every CSV line, with its quoting undone.
WITH split AS (
    SELECT file_path, line_no,
           regexp_extract_all(
               ',' || CASE WHEN line_no = 1 AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END,
               ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM export_lines
), single AS (
    SELECT file_path, line_no, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM split
)
SELECT file_path, line_no, place,
       CASE WHEN field LIKE '"%"' THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END AS value
FROM single
