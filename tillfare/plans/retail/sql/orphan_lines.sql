-- uses: judged_orders, judged_lines, clean_orders
SELECT cells[1] AS order_id, cells[2] AS amount, loaded_date,
       CASE WHEN coalesce(id, '') = '' THEN 'blank_id'
            WHEN id IN (SELECT id FROM judged_orders) THEN 'order_rejected'
            ELSE 'order_missing'
       END AS cause
FROM judged_lines ANTI JOIN clean_orders ON judged_lines.id = clean_orders.order_id
