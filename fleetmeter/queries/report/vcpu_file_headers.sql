-- What each handed-in file's header lacks or offers.
WITH files AS (
    SELECT DISTINCT file_path FROM export_lines WHERE starts_with(file_path, 'vcpu/')
), named AS (
    SELECT file_path, list(coalesce(name, '')) AS names FROM files LEFT JOIN csv_headers USING (file_path) GROUP BY ALL
)
SELECT file_path,
       coalesce(array_to_string([needed FOR needed IN ['arch', 'cloud', 'month', 'region', 'vcpu_hours', 'year']
                                 IF NOT list_contains(names, needed)], ','), '') AS missing_columns,
       list_contains(names, 'vcpus') AS has_vcpus_column
FROM named
