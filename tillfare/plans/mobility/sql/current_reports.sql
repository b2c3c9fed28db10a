-- uses: typed_reports
SELECT DISTINCT ON (month_year, license_class) *
FROM typed_reports
WHERE month_year IS NOT NULL AND license_class IS NOT NULL
ORDER BY month_year, license_class, loaded_date DESC,
         [coalesce(measure, '-inf') FOR measure IN [
             trips_per_day, farebox_per_day, unique_drivers, unique_vehicles, vehicles_per_day,
             avg_days_vehicles_on_road, avg_hours_per_day_per_vehicle, avg_days_drivers_on_road,
             avg_hours_per_day_per_driver, avg_minutes_per_trip, percent_of_trips_paid_with_credit_card,
             trips_per_day_shared
         ]] DESC
