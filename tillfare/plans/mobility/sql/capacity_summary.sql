-- uses: capacity_metrics
WITH statistics AS (
    SELECT scenario,
           avg(COLUMNS(* EXCLUDE (scenario, run_id))) AS '\0_mean',
           stddev_samp(COLUMNS(* EXCLUDE (scenario, run_id))) AS '\0_std',
           quantile_cont(COLUMNS(* EXCLUDE (scenario, run_id)), 0.05) AS '\0_p05',
           quantile_cont(COLUMNS(* EXCLUDE (scenario, run_id)), 0.95) AS '\0_p95'
    FROM capacity_metrics
    GROUP BY scenario
)
SELECT scenario,
       COLUMNS('^served_trips_per_day_mean_(mean|std|p05|p95)$'),
       COLUMNS('^unmet_trips_per_day_mean_(mean|std|p05|p95)$'),
       COLUMNS('^service_rate_pct_(mean|std|p05|p95)$'),
       COLUMNS('^capacity_pressure_mean_(mean|std|p05|p95)$'),
       COLUMNS('^active_vehicles_per_day_mean_(mean|std|p05|p95)$'),
       COLUMNS('^shared_trips_per_day_mean_(mean|std|p05|p95)$'),
       COLUMNS('^farebox_per_day_covered_mean_(mean|std|p05|p95)$'),
       COLUMNS('^emissions_index_mean_(mean|std|p05|p95)$'),
       COLUMNS('^avg_minutes_per_trip_weighted_(mean|std|p05|p95)$')
FROM statistics
