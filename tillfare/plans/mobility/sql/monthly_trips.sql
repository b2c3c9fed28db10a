-- uses: monthly_dashboard
SELECT month_year, total_trips FROM monthly_dashboard ORDER BY month_year NULLS LAST
