SELECT * EXCLUDE (region) FROM vendor_figures WHERE region IS NULL AND month IS NOT NULL
