-- uses: monthly_panel
SELECT *,
       trips_per_day / nullif(greatest(unique_vehicles, 0), 0) AS trips_per_vehicle,
       trips_per_day / nullif(greatest(unique_drivers, 0), 0) AS trips_per_driver
FROM monthly_panel
