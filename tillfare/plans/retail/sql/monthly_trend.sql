-- uses: monthly_kpi
SELECT order_year, order_month, month_name, year_month, total_sales, total_profit, total_quantity,
       lag(total_sales) OVER (ORDER BY year_month) AS prev_month_sales,
       round((10000000 * (total_sales - prev_month_sales))::HUGEINT
             // nullif(100 * prev_month_sales, 0)::HUGEINT * 0.001, 2)::DECIMAL(22, 2) AS mom_growth_pct
FROM monthly_kpi
ORDER BY year_month
