SELECT order_id, count(*) AS occurrences, count(DISTINCT [order_date, customer_name, state, city]) AS versions
FROM stg_orders
GROUP BY order_id
HAVING count(*) > 1
ORDER BY occurrences DESC
