-- uses: sales_history
-- Replays every candidate cover, where the job searches.
WITH RECURSIVE replay AS (
    SELECT category, sub_category, twentieths, 1 AS period, twentieths / 20 * opening AS stock,
           0::DOUBLE AS demanded, 0::DOUBLE AS sold, 0::DOUBLE AS held
    FROM (SELECT *, unnest(range(10, 101)) AS twentieths FROM sales_history WHERE period = 1)
    UNION ALL
    SELECT category, sub_category, twentieths, period + 1,
           remaining + greatest(0, twentieths / 20 * outlook - remaining),
           wanted, least(stock, wanted), remaining
    FROM (SELECT *, stock - least(stock, wanted) AS remaining
          FROM replay JOIN sales_history USING (category, sub_category, period))
),
tried AS (
    SELECT category, sub_category, (twentieths * 0.05)::DECIMAL(3, 2) AS inventory_cover,
           100 * sum(sold) / sum(demanded) AS fill_rate_pct, fill_rate_pct >= 95 - 1e-9 AS reached,
           avg(held) AS avg_inventory
    FROM replay
    WHERE period > 1
    GROUP BY category, sub_category, twentieths
)
SELECT DISTINCT ON (category, sub_category)
       category, sub_category, inventory_cover, reached, fill_rate_pct, avg_inventory
FROM tried
WHERE reached OR inventory_cover = 5
ORDER BY category, sub_category, inventory_cover
