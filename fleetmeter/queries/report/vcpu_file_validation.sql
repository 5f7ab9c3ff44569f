SELECT header.*, count(fate) AS records, count(*) FILTER (fate = 'dropped') AS dropped,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'loaded') AS loaded
FROM vcpu_file_headers header
LEFT JOIN vcpu_file_records USING (file_path)
GROUP BY ALL
