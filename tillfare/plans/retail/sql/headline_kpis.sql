-- uses: sales_totals
SELECT total_sales, total_profit, total_quantity, coalesce(order_count, 0) AS total_orders, avg_order_value,
       profit_margin_pct AS overall_profit_margin_pct
FROM (SELECT 'all' AS report) LEFT JOIN sales_totals USING (report)
