WITH valid AS (
    SELECT *, list_filter([order_date, ship_date, delivered_date], lambda day: day IS NOT NULL) AS known_dates,
           CASE WHEN promised_date IS NULL OR promised_date < order_date OR known_dates != list_sort(known_dates)
                    THEN 'unusable'
                WHEN delivered_date IS NULL THEN 'open'
                WHEN delivered_date > promised_date THEN 'late'
                ELSE 'on_time' END AS delivery_status
    FROM supply_shipments JOIN supply_products USING (product_id) JOIN supply_suppliers USING (supplier_id)
    WHERE order_date IS NOT NULL AND quantity > 0
      AND unit_price_cents >= 0 AND freight_cents >= 0 AND unit_cost_cents >= 0
)
SELECT shipment_id, product_id, supplier_id,
       IF(trim(product_type, ' ') != '', upper(trim(product_type, ' ')), 'UNKNOWN') AS product_type,
       IF(trim(carrier, ' ') != '', upper(trim(carrier, ' ')), 'UNKNOWN') AS carrier,
       IF(trim(ship_mode, ' ') != '', upper(trim(ship_mode, ' ')), 'UNKNOWN') AS ship_mode,
       order_date, quantity,
       CASE WHEN defective_units >= 0 AND defective_units <= quantity THEN defective_units END AS defective_units,
       (quantity::HUGEINT * unit_price_cents * 0.01)::DECIMAL(22, 2) AS revenue,
       (quantity::HUGEINT * unit_cost_cents * 0.01)::DECIMAL(22, 2) AS supply_cost,
       (freight_cents * 0.01)::DECIMAL(22, 2) AS freight_cost,
       (revenue - supply_cost - freight_cost)::DECIMAL(22, 2) AS profit,
       delivery_status,
       CASE WHEN delivery_status IN ('on_time', 'late') THEN delivered_date - order_date END::INT AS delivery_days
FROM valid
