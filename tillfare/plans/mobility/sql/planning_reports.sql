-- uses: monthly_panel
SELECT * EXCLUDE (avg_days_vehicles_on_road, avg_days_drivers_on_road, avg_hours_per_day_per_driver,
                  percent_of_trips_paid_with_credit_card)
FROM monthly_panel
WHERE trips_per_day >= 0
  AND COLUMNS('^(month_year|license_class|unique_.*|vehicles_per_day|.*_per_vehicle|.*_per_trip)$') IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY month_year, license_class) = 1
