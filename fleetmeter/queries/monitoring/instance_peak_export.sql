SELECT * EXCLUDE (span, reports_memory) FROM peak_figures WHERE span = 'last day'
