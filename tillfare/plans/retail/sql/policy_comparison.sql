-- uses: inventory_state
WITH expected AS (
    SELECT scenario, category, sub_category,
           avg(gain) AS expected_profit, min(gain) AS worst_run_profit, avg(lost) AS expected_lost_units
    FROM (SELECT scenario, category, sub_category, run_id, sum(profit) AS gain, sum(lost_units) AS lost
          FROM inventory_state
          GROUP BY ALL)
    GROUP BY ALL
)
SELECT expected.* EXCLUDE (expected_lost_units),
       expected.expected_profit - base.expected_profit AS profit_change,
       expected.expected_lost_units,
       expected.expected_lost_units - base.expected_lost_units AS lost_units_change
FROM expected LEFT JOIN (SELECT * FROM expected WHERE scenario = 'baseline') AS base USING (category, sub_category)
