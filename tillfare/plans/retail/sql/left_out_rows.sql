-- uses: judged_orders, judged_lines, clean_orders
WITH verdicts AS (
    SELECT 'stg_orders' AS table_name, CASE WHEN place > 1 AND id <> '' THEN 'duplicate' ELSE fault END AS reason, cells
    FROM judged_orders
    UNION ALL
    SELECT 'stg_details',
           CASE WHEN place > 1 THEN 'duplicate'
                WHEN fault IS NOT NULL THEN fault
                WHEN id NOT IN (SELECT order_id FROM clean_orders) THEN 'orphan'
           END,
           cells
    FROM judged_lines
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
