-- uses: inventory_state
SELECT * FROM inventory_state QUALIFY run_id = min(run_id) OVER (PARTITION BY scenario)
