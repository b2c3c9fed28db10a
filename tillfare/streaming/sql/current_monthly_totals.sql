-- uses: current_reports
SELECT month_year, count(*) AS classes, sum(trips_per_day)::BIGINT AS total_trips,
       sum(unique_drivers)::BIGINT AS total_drivers, sum(unique_vehicles)::BIGINT AS total_vehicles,
       sum(farebox_per_day)::BIGINT AS total_farebox, max(loaded_date) AS last_loaded_date
FROM current_reports
GROUP BY month_year
