-- uses: recent_reports, trend_fit
SELECT license_class, month(month_year)::INT AS month_of_year, count(*)::INT AS observations,
       avg(ratio) / nullif(avg(avg(ratio)) OVER (PARTITION BY license_class), 0) AS seasonal_index
FROM (SELECT *, trips_per_day / greatest(1, coalesce(exp(intercept + raw_slope * x) - 1,
                                                     avg(trips_per_day) OVER (PARTITION BY license_class))) AS ratio
      FROM recent_reports JOIN trend_fit USING (license_class))
GROUP BY 1, 2
