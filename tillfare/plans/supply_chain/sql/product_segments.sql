-- uses: shipment_facts
WITH totals AS (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue, coalesce(sum(profit), 0)::DECIMAL(22, 2) AS profit,
           date_trunc('month', min(order_date)) AS first_month
    FROM supply_products LEFT JOIN shipment_facts USING (product_id)
    GROUP BY product_id
),
calendar AS (
    SELECT product_id,
           unnest(generate_series(first_month, (SELECT max(order_date) FROM shipment_facts), INTERVAL 1 MONTH)) AS month
    FROM totals
),
demand AS (
    SELECT calendar.product_id, coalesce(sum(quantity), 0) AS quantity
    FROM calendar LEFT JOIN shipment_facts
      ON shipment_facts.product_id = calendar.product_id AND date_trunc('month', order_date) = month
    GROUP BY calendar.product_id, month
),
variation AS (
    SELECT product_id, count(*) AS months, CASE WHEN months > 1 THEN stddev_pop(quantity) / avg(quantity) END AS demand_cv
    FROM demand
    GROUP BY product_id
),
ranked AS (
    SELECT *, sum(revenue) OVER () AS everything,
           coalesce(sum(revenue) OVER (ORDER BY revenue DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS higher
    FROM totals
)
SELECT product_id, units, revenue, profit,
       CASE WHEN 5 * higher < 4 * everything THEN 'A' WHEN 20 * higher < 19 * everything THEN 'B' ELSE 'C' END
           AS value_class,
       coalesce(months, 0)::INT AS months, demand_cv,
       CASE WHEN demand_cv <= 0.5 + 1e-12 THEN 'X' WHEN demand_cv <= 1 + 1e-12 THEN 'Y' WHEN demand_cv > 1 THEN 'Z' END
           AS demand_class
FROM ranked LEFT JOIN variation USING (product_id)
