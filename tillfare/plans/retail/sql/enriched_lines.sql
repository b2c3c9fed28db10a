-- uses: order_lines, state_regions
SELECT order_id, order_date, customer_name, state, city, category, sub_category, payment_mode, amount, profit, quantity,
       round((10000000 * profit::DECIMAL(22, 2))::HUGEINT // nullif(100 * amount, 0)::HUGEINT * 0.001, 2)
           AS profit_margin_pct,
       ['Loss', 'Break Even', 'Profitable'][sign(profit) + 2] AS profit_flag,
       round((1000 * amount)::HUGEINT // quantity * 0.001, 2) AS revenue_per_unit,
       day(order_date) AS order_day,
       month(order_date) AS order_month,
       format('{:9}', monthname(order_date)) AS order_month_name,
       monthname(order_date) AS order_month_name_trim,
       year(order_date) AS order_year,
       quarter(order_date) AS order_quarter,
       format('Q{}', quarter(order_date)) AS quarter_label,
       format('{:9}', dayname(order_date)) AS day_name,
       dayname(order_date) AS day_name_trim,
       dayofweek(order_date) AS day_of_week,
       weekofyear(order_date) AS week_of_year,
       coalesce(MAP {'Electronics': 'Tech & Gadgets', 'Furniture': 'Home & Office',
                     'Clothing': 'Fashion & Apparel'}[category], 'Other') AS category_bucket,
       coalesce(region, 'Other') AS state_region,
       coalesce(MAP {'COD': 'Cash', 'EMI': 'Deferred', 'UPI': 'Digital',
                     'Credit Card': 'Card', 'Debit Card': 'Card'}[payment_mode], 'Other') AS payment_type_group,
       ['Low Value', 'Mid Value', 'High Value'][1 + (amount >= 2000)::INT + (amount >= 5000)::INT]
           AS order_value_segment,
       strftime(order_date, '%Y-%m') AS year_month
FROM order_lines LEFT JOIN state_regions USING (state)
