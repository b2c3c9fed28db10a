-- uses: planning_reports
WITH split AS (
    SELECT *, date_diff('month', month_year, max(month_year) OVER (PARTITION BY license_class)) < 12 AS held_out
    FROM planning_reports
),
known AS (
    SELECT *, row_number() OVER (PARTITION BY license_class ORDER BY month_year) - 1 AS x
    FROM (SELECT * FROM split WHERE NOT held_out
          QUALIFY row_number() OVER (PARTITION BY license_class ORDER BY month_year DESC) <= 36)
),
lines AS (
    SELECT license_class, max(month_year) AS origin_month, arg_max(trips_per_day, month_year) AS origin_trips,
           avg(trips_per_day) AS flat,
           CASE WHEN count(*) > 2 THEN regr_slope(ln(1 + trips_per_day), x) END AS b,
           regr_intercept(ln(1 + trips_per_day), x) AS a
    FROM known
    GROUP BY license_class
),
seasons AS (
    SELECT license_class, month_of_year,
           avg(ratio) / nullif(avg(avg(ratio)) OVER (PARTITION BY license_class), 0) AS season
    FROM (SELECT license_class, month(month_year) AS month_of_year,
                 trips_per_day / greatest(1, coalesce(exp(a + b * x) - 1, flat)) AS ratio
          FROM known JOIN lines USING (license_class))
    GROUP BY 1, 2
),
errors AS (
    SELECT *, date_diff('month', origin_month, month_year) AS step,
           origin_trips * exp(least(greatest(coalesce(b, 0), -0.025), 0.025) * step) * coalesce(season, 1)
               - trips_per_day AS error
    FROM (SELECT *, month(month_year) AS month_of_year FROM split WHERE held_out)
    JOIN lines USING (license_class)
    LEFT JOIN seasons USING (license_class, month_of_year)
)
SELECT license_class, origin_month, count(*)::INT AS months_compared, avg(error) AS bias, avg(abs(error)) AS mae,
       100 * sum(abs(error)) / nullif(sum(trips_per_day), 0) AS wape_pct
FROM errors
WHERE step <= 12
GROUP BY ALL
