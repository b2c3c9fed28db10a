-- uses: sales_totals
SELECT year(first_day)::INT AS order_year, total_sales, total_profit, total_quantity, order_count, unique_customers
FROM sales_totals
WHERE report = 'year'
ORDER BY first_day
