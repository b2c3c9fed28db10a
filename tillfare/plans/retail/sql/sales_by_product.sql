-- uses: sales_totals
SELECT a AS category, b AS sub_category, total_sales, total_profit, total_quantity, profit_margin_pct,
       dense_rank() OVER (ORDER BY cents DESC) AS revenue_rank
FROM sales_totals
WHERE report = 'product'
ORDER BY total_sales DESC
