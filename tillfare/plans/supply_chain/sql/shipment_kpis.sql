-- uses: shipment_facts
SELECT dimension, member, count(*) AS shipments, count(*) FILTER (delivery_status = 'open') AS open_shipments,
       count(defective_units) AS inspected_shipments,
       count(*) FILTER (delivery_status IN ('on_time', 'late')) AS timed_shipments,
       count(DISTINCT product_id) AS products, count(DISTINCT supplier_id) AS suppliers, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(22, 2) AS revenue, sum(supply_cost)::DECIMAL(22, 2) AS supply_cost,
       sum(freight_cost)::DECIMAL(22, 2) AS freight_cost, sum(profit)::DECIMAL(22, 2) AS profit,
       100 * sum(profit) / nullif(sum(revenue), 0) AS margin_pct,
       100 * sum(defective_units) / sum(quantity) FILTER (defective_units IS NOT NULL) AS defect_pct,
       100 * count(*) FILTER (delivery_status = 'on_time') / nullif(timed_shipments, 0) AS on_time_pct,
       avg(delivery_days) AS avg_delivery_days, quantile_cont(delivery_days, 0.95) AS p95_delivery_days
FROM (SELECT *, unnest(['overall', 'month', 'product_type', 'ship_mode']) AS dimension,
             unnest(['ALL', strftime(order_date, '%Y-%m'), product_type, ship_mode]) AS member
      FROM shipment_facts)
GROUP BY dimension, member
ORDER BY dimension, member
