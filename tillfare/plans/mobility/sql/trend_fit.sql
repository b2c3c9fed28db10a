-- uses: recent_reports
SELECT license_class, count(*)::INT AS points, min(month_year) AS first_month, max(month_year) AS last_month,
       CASE WHEN points > 2 THEN regr_slope(ln(1 + trips_per_day), x) END AS raw_slope,
       CASE WHEN points > 2 THEN regr_intercept(ln(1 + trips_per_day), x) END AS intercept,
       least(greatest(coalesce(raw_slope, 0), -0.025), 0.025) AS slope
FROM recent_reports
GROUP BY license_class
