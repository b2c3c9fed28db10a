-- uses: monthly_panel
SELECT sum(trips_per_day)::BIGINT AS total_trips,
       avg(COLUMNS('^(trips_per_day|unique_.*)$')) AS 'avg_\1',
       avg(farebox_per_day) AS avg_farebox_per_day
FROM monthly_panel
