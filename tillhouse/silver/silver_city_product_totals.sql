SELECT * EXCLUDE (origin) FROM totals WHERE origin = 'bronze'
