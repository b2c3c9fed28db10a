-- uses: sales_totals
SELECT a AS customer_name, order_count, total_sales AS total_spend, total_profit,
       first_day AS first_order_date, last_day AS last_order_date,
       (last_day - first_day)::INT AS customer_lifespan_days, avg_order_value,
       ['Bronze', 'Silver', 'Gold', 'Platinum'][1 + len([1 FOR bar IN [2000, 5000, 10000] IF total_sales >= bar])]
           AS customer_tier,
       round(10000 * (rank() OVER (ORDER BY cents) - 1) // greatest(count(*) OVER () - 1, 1) * 0.01, 1)::DECIMAL(4, 1)
           AS spend_percentile
FROM sales_totals
WHERE report = 'customer'
ORDER BY total_sales DESC
