-- uses: clean_orders, clean_lines
SELECT clean_orders.*, count(amount) AS line_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_sales
FROM clean_orders LEFT JOIN clean_lines USING (order_id)
GROUP BY ALL
