WITH headers AS (SELECT order_id, count(*) AS n FROM stg_orders GROUP BY ALL),
     lines AS (SELECT order_id, count(*) AS n FROM stg_details GROUP BY ALL)
SELECT coalesce(headers.order_id, lines.order_id) AS order_id,
       CASE WHEN headers.n > 1 THEN 'repeated_order' ELSE 'orphan_lines' END AS problem,
       coalesce(headers.n, 0) AS order_rows,
       coalesce(lines.n, 0) AS line_rows,
       order_rows * line_rows AS joined_rows
FROM headers FULL JOIN lines ON headers.order_id IS NOT DISTINCT FROM lines.order_id
WHERE headers.n IS DISTINCT FROM 1
