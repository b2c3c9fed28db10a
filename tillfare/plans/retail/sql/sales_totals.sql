-- uses: order_lines
-- The measures of all reports, for each report's groups. Quotients are cut off in whole numbers and then rounded.
WITH members AS (
    SELECT *, unnest([
        {'report': 'all', 'a': '', 'b': ''},
        {'report': 'state', 'a': state, 'b': ''},
        {'report': 'city', 'a': city, 'b': state},
        {'report': 'customer', 'a': customer_name, 'b': ''},
        {'report': 'category', 'a': category, 'b': ''},
        {'report': 'product', 'a': category, 'b': sub_category},
        {'report': 'payment', 'a': payment_mode, 'b': ''},
        {'report': 'month', 'a': strftime(order_date, '%Y-%m'), 'b': ''},
        {'report': 'quarter', 'a': year(order_date)::VARCHAR, 'b': quarter(order_date)::VARCHAR},
        {'report': 'year', 'a': year(order_date)::VARCHAR, 'b': ''}
    ], recursive := true)
    FROM order_lines
)
SELECT report, a, b,
       min(order_date) AS first_day, max(order_date) AS last_day,
       sum(amount)::DECIMAL(22, 2) AS total_sales,
       sum(profit)::DECIMAL(22, 2) AS total_profit,
       sum(amount - profit)::DECIMAL(22, 2) AS total_cost,
       sum(quantity)::BIGINT AS total_quantity,
       count(*) AS transaction_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_name) AS unique_customers,
       (100 * total_sales)::HUGEINT AS cents,
       round((10000000 * total_profit)::HUGEINT // nullif(cents, 0) * 0.001, 2)::DECIMAL(22, 2) AS profit_margin_pct,
       round(10 * cents // order_count * 0.001, 2)::DECIMAL(22, 2) AS avg_order_value,
       round(10 * cents // total_quantity * 0.001, 2)::DECIMAL(22, 2) AS avg_selling_price,
       round(100000 * cents // nullif(sum(cents) OVER (PARTITION BY report), 0) * 0.001, 2)::DECIMAL(22, 2)
           AS sales_share_pct
FROM members
GROUP BY report, a, b
