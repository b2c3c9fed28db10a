-- uses: monthly_baseline, product_parameters
SELECT category, sub_category, month_of_year,
       CASE WHEN quantity = 0 THEN 0.35 ELSE least(greatest(quantity / level, 0.25), 3) END AS season,
       level * season AS expected_units
FROM monthly_baseline JOIN product_parameters USING (category, sub_category)
