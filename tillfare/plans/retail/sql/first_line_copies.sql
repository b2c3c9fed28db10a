-- uses: judged_lines
SELECT id AS order_id, money[1] AS amount, money[2] AS profit, units AS quantity,
       titled[1] AS category, titled[2] AS sub_category,
       CASE WHEN titled[3] IN ('Cod', 'Emi', 'Upi') THEN upper(titled[3]) ELSE titled[3] END AS payment_mode,
       loaded_date AS received_date
FROM judged_lines
WHERE fault IS NULL AND place = 1
