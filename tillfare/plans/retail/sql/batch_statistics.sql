-- uses: judged_orders, judged_lines
SELECT table_name, loaded_date, count(*) AS staged_rows,
       count(*) FILTER (is_copy) AS duplicate_rows,
       count(fault) FILTER (NOT is_copy) AS rejected_rows,
       staged_rows - duplicate_rows - rejected_rows AS accepted_rows,
       round(100000 * rejected_rows // staged_rows * 0.001, 2)::DECIMAL(5, 2) AS error_rate_pct
FROM (SELECT 'stg_orders' AS table_name, loaded_date, fault, place_in_batch > 1 AND coalesce(id, '') <> '' AS is_copy
      FROM judged_orders
      UNION ALL
      SELECT 'stg_details', loaded_date, fault, place_in_batch > 1 FROM judged_lines)
GROUP BY table_name, loaded_date
