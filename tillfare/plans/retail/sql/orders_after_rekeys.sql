-- uses: counting_rekeys, clean_orders, orders_with_line_totals
WITH accepted AS (
    SELECT *
    FROM counting_rekeys
    WHERE old_id IN (SELECT order_id FROM clean_orders) AND new_id NOT IN (SELECT order_id FROM clean_orders)
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
)
SELECT coalesce(new_id, order_id) AS order_id, old_id AS previous_order_id, line_count, total_sales
FROM orders_with_line_totals LEFT JOIN accepted ON order_id = old_id
