-- uses: inventory_state
SELECT * EXCLUDE (demand_units, gross_units_sold, lost_units, ending_inventory, replenishment_order)
FROM inventory_state
