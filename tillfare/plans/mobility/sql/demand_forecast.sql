-- uses: trend_fit, seasonal_index, latest_ratios
SELECT license_class, step::INT AS step, month_year, coalesce(seasonal_index.seasonal_index, 1) AS seasonal_index,
       last_trips * exp(slope * step) * coalesce(seasonal_index.seasonal_index, 1) AS base_trips_per_day
FROM (SELECT *, (last_month + to_months(step::INT))::DATE AS month_year, month(month_year) AS month_of_year
      FROM (SELECT *, unnest(range(1, 13)) AS step FROM latest_ratios))
JOIN trend_fit USING (license_class)
LEFT JOIN seasonal_index USING (license_class, month_of_year)
