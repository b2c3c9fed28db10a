-- uses: flagged_lines, duplicate_order_ids, bad_order_dates
WITH of_orders AS (
    SELECT count(*) AS total_rows,
           count(*) - count(DISTINCT [order_id, order_date, customer_name, state, city]) AS duplicate_rows,
           count(*) - count(COLUMNS('^(order_id|order_date|customer_name|state|city)$')) AS 'null_\1',
           (SELECT count(*) FROM duplicate_order_ids) AS duplicate_order_ids,
           (SELECT count(*) FROM bad_order_dates WHERE bad_format) AS bad_date_format,
           count(*) FILTER (trim(order_id, ' ') = '') AS blank_order_id
    FROM stg_orders
),
of_lines AS (
    SELECT count(*) AS total_rows,
           count(*) - count(DISTINCT [order_id, amount, profit, quantity, category, sub_category, payment_mode])
               AS duplicate_rows,
           count(*) - count(COLUMNS('^(order_id|amount|profit|quantity|category|sub_category|payment_mode)$'))
               AS 'null_\1',
           count(*) FILTER (trim(category, ' ') = '') AS blank_category,
           count(*) FILTER (non_numeric) AS non_numeric,
           count(*) FILTER (non_positive) AS non_positive
    FROM flagged_lines
)
SELECT 'stg_orders' AS table_name, * FROM of_orders UNPIVOT (findings FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_details', * FROM of_lines UNPIVOT (findings FOR check_name IN (COLUMNS(*)))
