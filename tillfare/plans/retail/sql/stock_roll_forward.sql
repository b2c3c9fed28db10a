-- uses: demand_profile, product_parameters
WITH RECURSIVE months AS (
    SELECT scenario, run_id, category, sub_category, 0 AS month, 0::DOUBLE AS demand_units,
           0::DOUBLE AS gross_units_sold, 0::DOUBLE AS lost_units,
           level * inventory_cover AS ending_inventory, 0::DOUBLE AS replenishment_order
    FROM (SELECT *, unnest((SELECT list(DISTINCT run_id) FROM run_factors)) AS run_id
          FROM (SELECT *, unnest((SELECT list(retail_policies) FROM retail_policies), recursive := true)
                FROM product_parameters))
    UNION ALL
    SELECT scenario, run_id, category, sub_category, month + 1, wanted, least(stock, wanted) AS sold, wanted - sold,
           stock - sold, greatest(0, (target - (stock - sold)) * replenishment_multiplier)
    FROM (SELECT months.*, replenishment_multiplier,
                 ending_inventory + replenishment_order AS stock,
                 coming.expected_units * inventory_cover AS target,
                 greatest(0, present.expected_units * (1 + demand_change)
                             * coalesce(IF(isnan(demand_factor), NULL, demand_factor), 1)) AS wanted
          FROM months
          JOIN retail_policies USING (scenario)
          JOIN demand_profile AS present USING (category, sub_category)
          JOIN demand_profile AS coming USING (category, sub_category)
          LEFT JOIN run_factors ON run_factors.run_id = months.run_id AND run_factors.month_of_year = month + 1
          WHERE present.month_of_year = month + 1 AND coming.month_of_year = (month + 1) % 12 + 1)
)
SELECT * FROM months WHERE month > 0
