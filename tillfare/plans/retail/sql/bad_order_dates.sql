-- uses: judged_orders
SELECT cells[1] AS order_id, cells[2] AS order_date,
       NOT regexp_full_match(cells[2], '[0-9]{2}-[0-9]{2}-[0-9]{4}') AS bad_format,
       day IS NULL OR year(day) < 1 AS unreadable
FROM judged_orders
WHERE cells[2] IS NOT NULL AND (bad_format OR unreadable)
