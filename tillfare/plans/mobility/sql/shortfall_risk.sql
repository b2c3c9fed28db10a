-- uses: capacity_what_if
WITH risk AS (
    SELECT scenario, license_class, avg(shortfall) AS unmet_mean, quantile_cont(shortfall, 0.95) AS unmet_p95,
           avg((shortfall > 0.000001)::INT) AS short_run_share
    FROM (SELECT scenario, license_class, run_id, avg(unmet_trips_per_day) AS shortfall
          FROM capacity_what_if
          GROUP BY ALL)
    GROUP BY ALL
)
SELECT risk.*, risk.unmet_mean - base.unmet_mean AS unmet_change
FROM risk LEFT JOIN (SELECT * FROM risk WHERE scenario = 'baseline') AS base USING (license_class)
