-- uses: trial_metrics
SELECT scenario, trial::INT AS run_year, served_trips_per_day_mean, unmet_trips_per_day_mean, service_rate_pct,
       capacity_pressure_mean, emissions_index_mean
FROM trial_metrics
WHERE kind = 'year'
