-- uses: order_lines
WITH observed AS (
    SELECT category, sub_category, month(order_date) AS month_of_year,
           sum(quantity) AS units, sum(amount) AS takings, sum(profit) AS gain,
           takings::DOUBLE / units AS price, (takings - gain)::DOUBLE / units AS cost
    FROM order_lines
    GROUP BY 1, 2, 3
),
typical AS (
    SELECT sub_category, median(price) FILTER (price > 0) AS usual_price, median(cost) FILTER (cost > 0) AS usual_cost
    FROM observed
    GROUP BY ALL
),
grid AS (SELECT *, unnest(range(1, 13)) AS month_of_year FROM (SELECT DISTINCT category, sub_category FROM observed))
SELECT category, sub_category, month_of_year::INT AS month_of_year, coalesce(units, 0)::BIGINT AS quantity,
       coalesce(takings, 0)::DECIMAL(22, 2) AS sales, coalesce(gain, 0)::DECIMAL(22, 2) AS profit,
       coalesce(price, usual_price, 0) AS asp, coalesce(cost, usual_cost, 0) AS unit_cost, units IS NULL AS imputed
FROM grid LEFT JOIN observed USING (category, sub_category, month_of_year) JOIN typical USING (sub_category)
