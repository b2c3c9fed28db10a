-- uses: judged_orders, judged_lines
SELECT id AS order_id, loaded_date, count(*) AS line_rows, order_loaded_date
FROM judged_lines LEFT JOIN (SELECT id, min(loaded_date) AS order_loaded_date FROM judged_orders GROUP BY id) USING (id)
WHERE id <> '' AND NOT coalesce(order_loaded_date <= loaded_date + 7, false)
GROUP BY ALL
