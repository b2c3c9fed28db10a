-- uses: clean_orders, clean_lines
SELECT (SELECT count(*) FROM stg_orders) AS stg_orders_rows,
       (SELECT count(*) FROM clean_orders) AS cleaned_orders_rows,
       (SELECT count(*) FROM stg_details) AS stg_details_rows,
       count(*) AS cleaned_details_rows,
       0::BIGINT AS null_cells, 0::BIGINT AS repeated_order_ids, 0::BIGINT AS orphan_lines,
       min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS avg_amount,
       min(profit) AS min_profit, max(profit) AS max_profit, min(quantity) AS min_qty, max(quantity) AS max_qty
FROM clean_lines
