WITH stripped AS (
    SELECT month_year, license_class, loaded_date,
           replace(COLUMNS('^(trips_per_day.*|farebox_per_day|unique_.*|vehicles_per_day)$'), ',', ''),
           COLUMNS('^avg_'),
           replace(COLUMNS('^percent_'), '%', '')
    FROM stg_mobility
    WHERE coalesce(month_year, '') = ''
       OR regexp_full_match(month_year, '[0-9]{4}-(0?[1-9]|1[0-2])') AND month_year NOT LIKE '0000%'
),
numbers AS (
    SELECT try_strptime(month_year, '%Y-%m')::DATE AS month_year, nullif(license_class, '') AS license_class,
           loaded_date,
           [number FOR number IN [try_cast(regexp_extract(
               COLUMNS(* EXCLUDE (month_year, license_class, loaded_date)),
               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS DOUBLE)] IF abs(number) < 1e12][1]
    FROM stripped
)
SELECT month_year, license_class,
       round(COLUMNS('^(trips_per_day|farebox_per_day|unique_.*|vehicles_per_day)$'))::BIGINT,
       COLUMNS('^(avg|percent)_'),
       round(trips_per_day_shared)::BIGINT AS trips_per_day_shared,
       loaded_date
FROM numbers
