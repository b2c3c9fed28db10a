-- uses: monthly_panel
WITH gaps AS (
    SELECT month_year, license_class,
           [name FOR name IN ['month_year', 'license_class', 'trips_per_day', 'unique_drivers', 'unique_vehicles',
                              'vehicles_per_day', 'avg_hours_per_day_per_vehicle', 'avg_minutes_per_trip']
            IF (to_json(monthly_panel) ->> name) IS NULL] AS absent
    FROM monthly_panel
)
SELECT month_year, license_class, count(*) AS reports, count(*) FILTER (len(absent) > 0) AS incomplete_reports,
       list_sort(list_distinct(flatten(list(absent)))) AS null_columns
FROM gaps
GROUP BY month_year, license_class
HAVING reports > 1 OR incomplete_reports > 0
