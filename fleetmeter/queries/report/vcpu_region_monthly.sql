SELECT * FROM vendor_figures WHERE region IS NOT NULL AND month IS NOT NULL
