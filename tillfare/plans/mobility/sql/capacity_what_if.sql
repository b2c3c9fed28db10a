-- uses: capacity_outcomes
SELECT scenario, trial AS run_id, month_year, license_class, demand_trips_per_day, served_trips_per_day,
       unmet_trips_per_day, service_rate_pct, active_vehicles_per_day, drivers, avg_minutes_per_trip,
       capacity_pressure, shared_trips_per_day, farebox_per_day_covered, emissions_index
FROM capacity_outcomes
WHERE kind = 'run'
