-- uses: sales_totals, state_regions
SELECT coalesce(region, 'Other') AS region, a AS state, total_sales, total_profit, order_count
FROM sales_totals LEFT JOIN state_regions ON a = state AND in_sales_report
WHERE report = 'state'
ORDER BY 1, total_sales DESC
