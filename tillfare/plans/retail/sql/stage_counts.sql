-- uses: clean_orders, clean_lines
SELECT 'stg_orders' AS table_name, count(*) AS row_count FROM stg_orders
UNION ALL SELECT 'cleaned_orders', count(*) FROM clean_orders
UNION ALL SELECT 'stg_details', count(*) FROM stg_details
UNION ALL SELECT 'cleaned_details', count(*) FROM clean_lines
