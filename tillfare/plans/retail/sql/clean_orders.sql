-- uses: valid_order_rows
SELECT order_id, order_date, customer_name, state, city FROM valid_order_rows WHERE place = 1
