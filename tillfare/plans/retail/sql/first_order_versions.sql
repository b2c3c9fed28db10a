-- uses: valid_order_rows
SELECT DISTINCT ON (order_id) order_id, order_date, customer_name, state, city, loaded_date
FROM valid_order_rows
WHERE place_in_batch = 1
ORDER BY order_id, loaded_date
