-- uses: monthly_panel
SELECT month_year,
       sum(trips_per_day)::BIGINT AS total_trips,
       sum(COLUMNS('^unique_(.*)$'))::BIGINT AS 'total_\1',
       sum(farebox_per_day)::BIGINT AS total_farebox,
       avg(COLUMNS('^(trips_per_day|farebox_per_day)$')) AS 'avg_\1',
       avg(COLUMNS('^percent_')) AS avg_credit_card_percent,
       avg(trips_per_day_shared) AS avg_shared_trips,
       total_trips / nullif(total_vehicles, 0) AS trips_per_vehicle,
       total_trips / nullif(total_drivers, 0) AS trips_per_driver
FROM monthly_panel
GROUP BY month_year
ORDER BY month_year NULLS LAST
