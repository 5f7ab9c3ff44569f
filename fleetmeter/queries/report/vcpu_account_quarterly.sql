SELECT * EXCLUDE (region, month) FROM vendor_figures WHERE region IS NULL AND month IS NULL
