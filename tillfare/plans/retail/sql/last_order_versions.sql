-- uses: valid_order_rows
SELECT order_id, order_date, customer_name, state, city,
       min(loaded_date) OVER (PARTITION BY order_id) AS first_loaded_date, loaded_date AS last_loaded_date
FROM valid_order_rows
WHERE place_in_batch = 1
QUALIFY loaded_date = max(loaded_date) OVER (PARTITION BY order_id)
