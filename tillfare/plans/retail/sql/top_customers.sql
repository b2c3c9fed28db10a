-- uses: sales_totals
SELECT a AS customer_name, order_count AS total_orders, total_sales, total_profit, total_quantity, profit_margin_pct,
       avg_order_value, rank() OVER (ORDER BY cents DESC) AS sales_rank
FROM sales_totals
WHERE report = 'customer'
ORDER BY total_sales DESC, a
LIMIT 10
