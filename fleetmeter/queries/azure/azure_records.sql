-- The records of the readable export files, with their month and hours.
WITH records AS (
    SELECT file_path, line_no, map_from_entries(list((field, value))) AS cell,
           max(trimmed) FILTER (field = 'usage_date') AS dated,
           max(trimmed) FILTER (field = 'info') AS trimmed_info,
           max(number) FILTER (field = 'quantity') AS hours
    FROM csv_cells
    JOIN azure_columns USING (file_path, place)
    GROUP BY file_path, line_no
    HAVING count(*) FILTER (field IN ('usage_date', 'quantity')) = 2
), months AS (
    SELECT *,
           CASE WHEN regexp_matches(dated, '^\d{4}(0[1-9]|1[0-2])') THEN [dated[1:4], dated[5:6]]
                WHEN regexp_matches(dated, '^\d{4}[-/](0[1-9]|1[0-2])') THEN [dated[1:4], dated[6:7]]
                WHEN regexp_matches(dated, '^(0?[1-9]|1[0-2])/\d{1,2}/\d{4}( |$)')
                    THEN [string_split(dated, '/')[3][1:4], string_split(dated, '/')[1]]
           END::INTEGER[] AS period
    FROM records
)
SELECT file_path, line_no, cell['usage_date'] AS usage_date, cell['category'] AS category,
       cell['subcategory'] AS subcategory, cell['service'] AS service, cell['region'] AS region,
       cell['quantity'] AS quantity, cell['info'] AS info, cell['meter'] AS meter, cell['resource_id'] AS resource_id,
       period[1] AS year, period[2] AS month, hours, trimmed_info
FROM months
