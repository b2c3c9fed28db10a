-- uses: inventory_metrics
WITH statistics AS (
    SELECT scenario,
           avg(COLUMNS(* EXCLUDE (scenario, run_id))) AS '\0_mean',
           stddev_samp(COLUMNS(* EXCLUDE (scenario, run_id))) AS '\0_std',
           quantile_cont(COLUMNS(* EXCLUDE (scenario, run_id)), 0.05) AS '\0_p05',
           quantile_cont(COLUMNS(* EXCLUDE (scenario, run_id)), 0.95) AS '\0_p95'
    FROM inventory_metrics
    GROUP BY scenario
)
SELECT scenario,
       COLUMNS('^revenue_(mean|std|p05|p95)$'),
       COLUMNS('^profit_(mean|std|p05|p95)$'),
       COLUMNS('^units_sold_(mean|std|p05|p95)$'),
       COLUMNS('^lost_units_(mean|std|p05|p95)$'),
       COLUMNS('^fill_rate_pct_(mean|std|p05|p95)$'),
       COLUMNS('^return_rate_pct_(mean|std|p05|p95)$'),
       COLUMNS('^avg_inventory_(mean|std|p05|p95)$'),
       COLUMNS('^inventory_turns_(mean|std|p05|p95)$')
FROM statistics
