-- uses: valid_lines, last_order_versions
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, monthname(order_date) AS month_name,
       strftime(order_date, '%Y-%m') AS year_month,
       sum(amount)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_name) AS unique_customers,
       round((10000000 * total_profit)::HUGEINT // nullif(100 * total_sales, 0)::HUGEINT * 0.001, 2)::DECIMAL(22, 2)
           AS profit_margin_pct,
       round((1000 * total_sales)::HUGEINT // order_count * 0.001, 2)::DECIMAL(22, 2) AS avg_order_value
FROM valid_lines JOIN last_order_versions USING (order_id)
GROUP BY 1, 2, 3, 4
ORDER BY year_month
