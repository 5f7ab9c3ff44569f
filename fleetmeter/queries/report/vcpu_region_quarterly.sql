SELECT * EXCLUDE (month) FROM vendor_figures WHERE region IS NOT NULL AND month IS NULL
