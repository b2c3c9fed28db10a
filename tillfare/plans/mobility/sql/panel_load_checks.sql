-- uses: monthly_panel
SELECT count(*) AS total_rows,
       count(*) - count(COLUMNS('^(month_year|license_class|trips_per_day|farebox_per_day|unique_.*)$')) AS 'null_\1',
       count(DISTINCT license_class) AS license_classes,
       min(month_year) AS first_month, max(month_year) AS last_month,
       sum(trips_per_day)::BIGINT AS total_trips_per_day,
       avg(COLUMNS('^(trips_per_day|unique_.*)$')) AS 'avg_\1'
FROM monthly_panel
