SELECT column_name, value, count(*) AS row_count
FROM (SELECT 'category' AS column_name, category AS value FROM stg_details
      UNION ALL SELECT 'sub_category', sub_category FROM stg_details
      UNION ALL SELECT 'payment_mode', payment_mode FROM stg_details
      UNION ALL SELECT 'state', state FROM stg_orders)
GROUP BY ALL
ORDER BY column_name, value NULLS LAST
