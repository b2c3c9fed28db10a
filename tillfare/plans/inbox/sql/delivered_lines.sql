-- uses: first_deliveries
SELECT order_id, amount, profit, quantity, category, sub_category, payment_mode, loaded_date
FROM first_deliveries
WHERE feed = 'details'
