-- uses: trial_metrics
SELECT scenario, moved.lever,
       moved.served_trips_per_day_mean - neutral.served_trips_per_day_mean AS served_change,
       moved.unmet_trips_per_day_mean - neutral.unmet_trips_per_day_mean AS unmet_change,
       moved.emissions_index_mean - neutral.emissions_index_mean AS emissions_change
FROM trial_metrics AS moved JOIN trial_metrics AS neutral USING (scenario)
WHERE moved.lever <> 'none' AND neutral.lever = 'none'
