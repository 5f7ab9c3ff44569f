-- One row per record and column of its file, with the field as text, trimmed, and as a number.
WITH cells AS (
    SELECT record.file_path, record.line_no, header.name, header.place, coalesce(field.value, '') AS value
    FROM export_lines record
    JOIN csv_headers header ON header.file_path = record.file_path
    LEFT JOIN csv_fields field
        ON field.file_path = record.file_path AND field.line_no = record.line_no AND field.place = header.place
    WHERE record.line_no > 1 AND record.line_text != ''
)
SELECT *,
       regexp_replace(value, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed,
       CASE WHEN regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(trimmed AS DOUBLE))
            THEN TRY_CAST(trimmed AS DOUBLE) END AS number
FROM cells
