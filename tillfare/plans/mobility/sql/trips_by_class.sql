-- uses: monthly_panel
SELECT license_class, count(*) AS record_count, sum(trips_per_day)::BIGINT AS total_trips,
       avg(COLUMNS('^(trips_per_day|unique_drivers)$')) AS 'avg_\1'
FROM monthly_panel
GROUP BY ALL
ORDER BY total_trips DESC NULLS FIRST
