-- uses: stg_orders=delivered_orders, stg_details=delivered_lines, corrected_monthly_kpi
SELECT * FROM corrected_monthly_kpi ORDER BY year_month
