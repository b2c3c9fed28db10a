SELECT DISTINCT ON (old_id) upper(trim(order_id, ' ')) AS old_id, upper(trim(new_order_id, ' ')) AS new_id
FROM order_changes
WHERE change_type = 'rekey' AND length(old_id) BETWEEN 1 AND 20 AND length(new_id) BETWEEN 1 AND 20 AND old_id <> new_id
ORDER BY old_id, requested_at DESC, change_id DESC
