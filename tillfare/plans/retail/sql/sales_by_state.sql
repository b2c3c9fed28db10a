-- uses: sales_totals
SELECT a AS state, total_sales, total_profit, total_quantity, order_count, profit_margin_pct
FROM sales_totals
WHERE report = 'state'
ORDER BY total_sales DESC
