-- uses: monthly_baseline
SELECT category, sub_category, greatest(avg(quantity), 0.2) AS level,
       median(asp) FILTER (asp > 0) AS asp, median(unit_cost) FILTER (unit_cost >= 0) AS unit_cost
FROM monthly_baseline
GROUP BY category, sub_category
