-- uses: planning_reports
SELECT license_class, year(month_year)::INT AS run_year, month(month_year)::INT AS month_of_year,
       coalesce(trips_per_day / nullif(avg(trips_per_day) OVER usual, 0), 1) AS demand_factor,
       coalesce(vehicles_per_day / nullif(avg(vehicles_per_day) OVER usual, 0), 1) AS vehicle_factor,
       coalesce(unique_drivers / nullif(avg(unique_drivers) OVER usual, 0), 1) AS driver_factor,
       coalesce(avg_minutes_per_trip / nullif(avg(avg_minutes_per_trip) OVER usual, 0), 1) AS minutes_factor
FROM planning_reports
WINDOW usual AS (PARTITION BY license_class, month(month_year))
