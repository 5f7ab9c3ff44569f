-- The probe lines that start with six numbers, with those as the list `field`.
WITH split AS (
    SELECT instance_id, timezone('UTC', ts) AS ts, hogs, max_cpus,
           [TRY_CAST(word AS DOUBLE) FOR word IN regexp_split_to_array(line_text, '[[:space:]]+')[1:6]
            IF regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(word AS DOUBLE))]
               AS field
    FROM telemetry_lines
    WHERE line_text[1] BETWEEN '0' AND '9'
)
SELECT * FROM split WHERE len(field) = 6
