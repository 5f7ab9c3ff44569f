SELECT * EXCLUDE (span) FROM peak_figures WHERE span = 'whole days'
