-- uses: sales_history
WITH RECURSIVE replay AS (
    SELECT scenario, category, sub_category, 1 AS period, '' AS year_month, 0::DOUBLE AS demand_units,
           0::DOUBLE AS gross_units_sold, 0::DOUBLE AS lost_units,
           inventory_cover * opening AS ending_inventory, 0::DOUBLE AS replenishment_order
    FROM (SELECT *, unnest((SELECT list(retail_policies) FROM retail_policies), recursive := true)
          FROM sales_history
          WHERE period = 1)
    UNION ALL
    SELECT scenario, category, sub_category, replay.period + 1, label, wanted,
           least(ending_inventory + replenishment_order, wanted) AS sold, wanted - sold,
           ending_inventory + replenishment_order - sold AS remaining,
           greatest(0, (inventory_cover * outlook - remaining) * replenishment_multiplier)
    FROM replay JOIN sales_history USING (category, sub_category, period) JOIN retail_policies USING (scenario)
)
SELECT * EXCLUDE (period) FROM replay WHERE period > 1
