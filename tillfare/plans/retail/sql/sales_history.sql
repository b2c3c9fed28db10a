-- uses: order_lines, demand_profile, product_parameters
WITH periods AS (
    SELECT first_day, row_number() OVER (ORDER BY first_day) AS period, count(DISTINCT year(first_day)) OVER () AS years
    FROM (SELECT DISTINCT date_trunc('month', order_date) AS first_day FROM order_lines)
),
sold AS (
    SELECT category, sub_category, date_trunc('month', order_date) AS first_day, sum(quantity) AS units
    FROM order_lines
    GROUP BY ALL
)
SELECT category, sub_category, period, strftime(first_day, '%Y-%m') AS label, coalesce(units, 0)::DOUBLE AS wanted,
       level / years AS opening, expected_units / years AS outlook
FROM periods
JOIN demand_profile ON month_of_year = month(first_day) % 12 + 1
JOIN product_parameters USING (category, sub_category)
LEFT JOIN sold USING (category, sub_category, first_day)
