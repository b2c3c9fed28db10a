-- uses: sales_totals
SELECT b AS sub_category, a AS category, total_sales, total_profit, total_quantity, profit_margin_pct,
       [['Problem', 'Dog'], ['Question', 'Star']][1 + (total_profit > 0)::INT][1 + (total_sales >= 5000)::INT]
           AS bcg_quadrant
FROM sales_totals
WHERE report = 'product'
ORDER BY total_profit DESC
