-- uses: sales_totals
SELECT a AS category, total_sales, total_profit, total_quantity, total_cost, transaction_count, profit_margin_pct,
       sales_share_pct
FROM sales_totals
WHERE report = 'category'
ORDER BY total_sales DESC
