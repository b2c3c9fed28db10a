-- uses: planning_reports
SELECT DISTINCT ON (license_class)
       license_class, month_year AS last_month, trips_per_day AS last_trips, vehicles_per_day AS last_vehicles,
       unique_drivers AS last_drivers, avg_minutes_per_trip AS last_minutes,
       avg_hours_per_day_per_vehicle AS last_hours,
       last_trips / greatest(last_vehicles, 1) AS trips_per_active_vehicle,
       farebox_per_day / nullif(last_trips, 0) AS fare_per_trip,
       coalesce(trips_per_day_shared / nullif(last_trips, 0), 0) AS shared_fraction
FROM planning_reports
ORDER BY license_class, month_year DESC
