-- uses: trial_metrics
SELECT scenario, trial AS run_id, served_trips_per_day_mean, unmet_trips_per_day_mean, service_rate_pct,
       capacity_pressure_mean, active_vehicles_per_day_mean, shared_trips_per_day_mean, farebox_per_day_covered_mean,
       emissions_index_mean, avg_minutes_per_trip_weighted
FROM trial_metrics
WHERE kind = 'run'
