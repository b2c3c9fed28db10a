-- uses: customer_segments, order_lines
SELECT customer_name, line_count, total_spend, last_order_date, customer_tier
FROM customer_segments JOIN (SELECT customer_name, count(*) AS line_count FROM order_lines GROUP BY ALL)
USING (customer_name)
