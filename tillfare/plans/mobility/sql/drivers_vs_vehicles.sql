-- uses: monthly_dashboard
SELECT month_year, total_drivers, total_vehicles FROM monthly_dashboard ORDER BY month_year NULLS LAST
