-- uses: order_lines
SELECT strftime(order_date, '%Y-%m') AS year_month, category,
       sum(amount)::DECIMAL(22, 2) AS total_sales, sum(profit)::DECIMAL(22, 2) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity, count(DISTINCT order_id) AS order_count
FROM order_lines
GROUP BY ALL
