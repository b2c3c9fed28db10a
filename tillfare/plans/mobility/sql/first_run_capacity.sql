-- uses: capacity_what_if
SELECT * FROM capacity_what_if QUALIFY run_id = min(run_id) OVER (PARTITION BY scenario)
