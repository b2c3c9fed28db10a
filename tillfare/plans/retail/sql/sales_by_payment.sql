-- uses: sales_totals
SELECT a AS payment_mode, transaction_count, total_sales, sales_share_pct, profit_margin_pct
FROM sales_totals
WHERE report = 'payment'
ORDER BY total_sales DESC
