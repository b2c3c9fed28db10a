-- uses: sales_totals
SELECT year(first_day)::INT AS order_year, month(first_day)::INT AS order_month, monthname(first_day) AS month_name,
       a AS year_month, total_sales, total_profit, total_quantity, order_count, unique_customers, profit_margin_pct,
       avg_order_value
FROM sales_totals
WHERE report = 'month'
ORDER BY a
