-- uses: flagged_lines
SELECT order_id, amount, profit, quantity, non_numeric, non_positive
FROM flagged_lines
WHERE non_numeric OR non_positive
