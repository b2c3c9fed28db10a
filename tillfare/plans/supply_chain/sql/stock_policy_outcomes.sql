-- uses: shipment_facts
WITH RECURSIVE recent AS MATERIALIZED (
    SELECT *, 90 - (max(order_date) OVER () - order_date) AS day FROM shipment_facts QUALIFY day > 0
),
daily AS MATERIALIZED (SELECT product_id, day, sum(quantity)::DOUBLE AS demand FROM recent GROUP BY ALL),
plans AS MATERIALIZED (
    SELECT product_id, stock_units, lead_time_days, unit_cost_cents, sum(quantity)::BIGINT AS demand_units,
           coalesce(sum(defective_units) / sum(quantity) FILTER (defective_units IS NOT NULL), 0) AS faulty,
           sum(revenue)::DOUBLE AS takings, sum(profit)::DOUBLE AS gain
    FROM recent JOIN supply_products USING (product_id)
    WHERE stock_units >= 0 AND lead_time_days >= 1
    GROUP BY ALL
),
replay AS (
    SELECT product_id, unnest(['lean', 'baseline', 'recommended', 'resilience']) AS scenario,
           unnest([3, 7, 14, 28]) AS safety, 1 AS day, stock_units::DOUBLE AS stock, []::DOUBLE[] AS placed,
           0::DOUBLE AS sold, 0::DOUBLE AS scrapped, 0::DOUBLE AS held
    FROM plans
    UNION ALL
    SELECT product_id, scenario, safety, day + 1, closing, list_prepend(greatest(0, wanted - closing - under_way), placed),
           sold + served, scrapped + arriving * faulty, held + closing
    FROM (SELECT *, coalesce(placed[lead_time_days], 0) AS arriving,
                 coalesce(list_sum(placed[1 : lead_time_days - 1]), 0) AS under_way,
                 least(coalesce(demand, 0), stock + arriving - arriving * faulty) AS served,
                 stock + arriving - arriving * faulty - served AS closing,
                 (lead_time_days + safety) * demand_units / 90 AS wanted
          FROM replay JOIN plans USING (product_id) LEFT JOIN daily USING (product_id, day)
          WHERE day <= 90)
)
SELECT scenario, product_id, demand_units, sold AS sold_units, demand_units - sold AS lost_units,
       scrapped AS scrapped_units, held / 90 AS avg_inventory, 100 * sold / demand_units AS service_level_pct,
       takings * sold / demand_units AS revenue, gain * sold / demand_units - scrapped * unit_cost_cents / 100 AS profit
FROM replay JOIN plans USING (product_id)
WHERE day = 91
