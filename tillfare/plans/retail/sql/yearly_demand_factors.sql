-- uses: monthly_kpi
SELECT order_year::BIGINT AS run_id, order_month AS month_of_year,
       total_quantity / avg(total_quantity) OVER (PARTITION BY order_month) AS demand_factor
FROM monthly_kpi
