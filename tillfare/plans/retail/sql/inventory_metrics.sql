-- uses: inventory_state, monthly_baseline
SELECT scenario, run_id, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
       sum(gross_units_sold) AS units_sold, sum(lost_units) AS lost_units,
       100 * units_sold / greatest(sum(demand_units), 1) AS fill_rate_pct,
       100 * sum(returned_units) / greatest(units_sold, 1) AS return_rate_pct,
       avg(ending_inventory) AS avg_inventory,
       coalesce(sum(cogs), 0) / greatest(avg_inventory * (SELECT avg(unit_cost) FROM monthly_baseline), 1)
           AS inventory_turns
FROM inventory_state
GROUP BY scenario, run_id
