-- uses: file_records
SELECT file_id, feed, loaded_date, cells[1] AS order_id, cells[2] AS order_date, cells[3] AS customer_name,
       cells[4] AS state, cells[5] AS city
FROM file_records
WHERE feed = 'orders' AND number > 1 AND len(cells) = 5
UNION ALL BY NAME
SELECT file_id, feed, loaded_date, cells[1] AS order_id, cells[2] AS amount, cells[3] AS profit, cells[4] AS quantity,
       cells[5] AS category, cells[6] AS sub_category, cells[7] AS payment_mode
FROM file_records
WHERE feed = 'details' AND number > 1 AND len(cells) = 7
