-- uses: sales_by_category
SELECT * EXCLUDE (total_quantity, sales_share_pct) FROM sales_by_category ORDER BY total_profit DESC
