SELECT * EXCLUDE (year, month, hours, trimmed_info) FROM azure_records
