-- uses: sales_totals
SELECT a AS city, b AS state, total_sales, total_profit, total_quantity, order_count
FROM sales_totals
WHERE report = 'city'
ORDER BY total_sales DESC, a, b
LIMIT 10
