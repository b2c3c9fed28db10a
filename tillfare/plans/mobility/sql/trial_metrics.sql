-- uses: capacity_outcomes
SELECT scenario, kind, trial, lever,
       fsum(COLUMNS('^((served|unmet|shared)_trips_per_day|active_vehicles_per_day|emissions_index)$')) / 12
           AS '\1_mean',
       100 * sum(served_trips_per_day) / nullif(sum(demand_trips_per_day), 0) AS service_rate_pct,
       sum(capacity_pressure * demand_trips_per_day) / nullif(sum(demand_trips_per_day), 0) AS capacity_pressure_mean,
       sum(farebox_per_day_covered) / count(DISTINCT month_year) FILTER (farebox_per_day_covered IS NOT NULL)
           AS farebox_per_day_covered_mean,
       sum(avg_minutes_per_trip * served_trips_per_day) / nullif(sum(served_trips_per_day), 0)
           AS avg_minutes_per_trip_weighted
FROM capacity_outcomes
GROUP BY scenario, kind, trial, lever
