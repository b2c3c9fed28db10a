-- uses: judged_orders
SELECT id AS order_id, day AS order_date, titled[1] AS customer_name, titled[2] AS state, titled[3] AS city,
       loaded_date, cells, place, place_in_batch
FROM judged_orders
WHERE fault IS NULL
