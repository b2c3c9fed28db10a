-- uses: panel_load_checks
SELECT first_month, last_month, total_trips_per_day, COLUMNS('^avg_') FROM panel_load_checks
