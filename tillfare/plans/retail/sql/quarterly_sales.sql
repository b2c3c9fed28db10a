-- uses: sales_totals
SELECT a::INT AS order_year, b::INT AS order_quarter, 'Q' || b AS quarter_label,
       total_sales, total_profit, total_quantity, order_count
FROM sales_totals
WHERE report = 'quarter'
ORDER BY first_day
