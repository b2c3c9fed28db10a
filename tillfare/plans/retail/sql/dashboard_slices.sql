-- uses: enriched_lines
SELECT order_year::INT AS order_year, state_region, category, payment_type_group,
       sum(amount)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_name) AS unique_customers,
       round((10000000 * total_profit)::HUGEINT // nullif(100 * total_sales, 0)::HUGEINT * 0.001, 2)::DECIMAL(22, 2)
           AS profit_margin_pct
FROM enriched_lines
GROUP BY CUBE (enriched_lines.order_year, state_region, category, payment_type_group)
HAVING count(*) > 0
