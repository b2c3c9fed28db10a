-- uses: clean_orders, clean_lines
SELECT strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT order_id) AS order_rows,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(amount) AS line_rows, count(*) FILTER (profit > 0) AS profitable_lines,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_sales
FROM clean_orders LEFT JOIN clean_lines USING (order_id)
GROUP BY ALL
