-- uses: sales_totals
SELECT a AS category, b AS sub_category, total_sales, total_profit, total_quantity, order_count, profit_margin_pct,
       avg_selling_price,
       rank() OVER (PARTITION BY a ORDER BY cents DESC) AS rank_in_category,
       rank() OVER (ORDER BY cents DESC) AS overall_rank
FROM sales_totals
WHERE report = 'product'
ORDER BY total_sales DESC
