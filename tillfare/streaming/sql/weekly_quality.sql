-- uses: flagged_lines
SELECT date_trunc('week', loaded_date)::DATE AS week_start, count(*) AS total_rows,
       count(*) FILTER (incomplete) AS incomplete_rows,
       count(*) FILTER (non_numeric) AS non_numeric_rows,
       count(*) FILTER (non_positive) AS non_positive_rows,
       count(*) FILTER (incomplete OR non_numeric OR non_positive) AS defect_rows,
       round(100000 * defect_rows // total_rows * 0.001, 2)::DECIMAL(5, 2) AS defect_rate_pct
FROM (SELECT *, list_bool_or([coalesce(trim(cell, ' '), '') = ''
                              FOR cell IN [order_id, amount, profit, quantity, category, sub_category, payment_mode]]
                ) AS incomplete
      FROM flagged_lines)
GROUP BY 1
