-- uses: counting_rekeys
WITH RECURSIVE walks AS (
    SELECT old_id AS start, new_id AS here, [old_id] AS passed FROM counting_rekeys
    UNION ALL
    SELECT start, new_id, list_append(passed, here)
    FROM walks JOIN counting_rekeys ON here = old_id
    WHERE NOT list_contains(passed, here)
),
ends AS (SELECT * FROM walks ANTI JOIN counting_rekeys ON here = old_id)
SELECT old_id AS order_id, here AS final_order_id, len(passed) AS hops, here IS NULL AS in_loop
FROM counting_rekeys LEFT JOIN ends ON start = old_id
