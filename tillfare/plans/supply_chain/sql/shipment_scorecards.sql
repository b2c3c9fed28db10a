-- uses: shipment_facts
WITH figures AS (
    SELECT entity_type, entity_id, coalesce(nullif(trim(name, ' '), ''), entity_id) AS entity_name, count(*) AS shipments,
           count(defective_units) AS inspected_shipments, count(delivery_days) AS timed_shipments,
           sum(revenue)::DECIMAL(22, 2) AS revenue, sum(profit)::DECIMAL(22, 2) AS profit,
           100 * sum(profit)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS margin_pct,
           100 * sum(defective_units) / sum(quantity) FILTER (defective_units IS NOT NULL) AS defect_pct,
           100 * count(*) FILTER (delivery_status = 'on_time') / nullif(timed_shipments, 0) AS on_time_pct,
           avg(delivery_days) AS avg_delivery_days
    FROM (SELECT *, unnest(['product', 'supplier', 'carrier']) AS entity_type,
                 unnest([product_id::VARCHAR, supplier_id::VARCHAR, carrier]) AS entity_id,
                 unnest([product_name, supplier_name, NULL]) AS name
          FROM shipment_facts JOIN supply_products USING (product_id) JOIN supply_suppliers USING (supplier_id))
    GROUP BY 1, 2, 3
),
scored AS (
    SELECT *, [IF(score < 0, 0, IF(score > 100, 100, score))
               FOR score IN [100 * margin_pct / 40, 100 * (10 - defect_pct) / 10, 100 * (on_time_pct - 50) / 50]] AS scores
    FROM figures
)
SELECT * EXCLUDE (scores), scores[1] AS profitability_score, scores[2] AS quality_score, scores[3] AS delivery_score,
       list_avg(scores) AS overall_score, 'DCBAA'[1 + floor(round(overall_score, 6) / 25)::INT] AS grade
FROM scored
