-- uses: orders_with_line_totals
SELECT *
FROM orders_with_line_totals AS kept
ANTI JOIN order_changes ON change_type = 'delete' AND kept.order_id = upper(trim(order_changes.order_id, ' '))
