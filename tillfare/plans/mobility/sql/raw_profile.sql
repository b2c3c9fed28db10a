WITH present AS (
    SELECT [cell FOR cell IN [COLUMNS(* EXCLUDE (loaded_date))]
            IF cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')][1]
    FROM stg_mobility
),
cells AS (
    SELECT *, CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND abs(try_cast(cell AS DOUBLE)) < 1e12 THEN try_cast(cell AS DOUBLE) END AS number
    FROM present UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT *, bool_or(cell IS NOT NULL AND number IS NULL) OVER (PARTITION BY column_name) AS is_text,
           CASE WHEN NOT is_text THEN number END AS value
    FROM cells
)
SELECT column_name,
       CASE WHEN is_text THEN 'string'
            WHEN bool_or(cell IS NULL OR regexp_matches(cell, '[.eE]')) THEN 'double'
            ELSE 'integer'
       END AS inferred_type,
       count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM present)) AS duplicate_rows,
       count(*) - count(cell) AS missing_cells,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM typed
GROUP BY column_name, is_text
