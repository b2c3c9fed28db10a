-- uses: first_deliveries
SELECT order_id, order_date, customer_name, state, city, loaded_date FROM first_deliveries WHERE feed = 'orders'
