-- uses: monthly_panel
WITH cells AS (
    SELECT *, CASE WHEN column_name NOT IN ('month_year', 'license_class') THEN try_cast(cell AS DOUBLE) END AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM monthly_panel) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS total_rows, 0::BIGINT AS duplicate_rows, count(*) - count(cell) AS null_count,
       count(cell) AS value_count,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM cells
GROUP BY column_name
