-- Every staged line with its fault, cleaned values, and place among its copies.
WITH parsed AS (
    SELECT loaded_date,
           [order_id, amount, profit, quantity, category, sub_category, payment_mode] AS cells,
           upper(trim(order_id, ' ')) AS id,
           [CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
                 THEN try_cast(round(try_cast(text AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) END
            FOR text IN [amount, profit]] AS money,
           CASE WHEN regexp_full_match(quantity, '[0-9]+') THEN nullif(try_cast(quantity AS INTEGER), 0) END AS units,
           [trim(text, ' ') FOR text IN [category, sub_category, payment_mode]] AS names
    FROM stg_details
)
SELECT id, money, units, cells, loaded_date,
       [array_to_string(
           [upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(name, '[\pL\pN]+|[^\pL\pN]+')], ''
        ) FOR name IN names] AS titled,
       CASE WHEN list_bool_or([coalesce(trim(cell, ' '), '') = '' FOR cell IN cells]) THEN 'blank_field'
            WHEN money[1] IS NULL OR money[2] IS NULL OR units IS NULL THEN 'bad_number'
            WHEN length(names[1]) > 50 OR length(names[2]) > 50 OR length(names[3]) > 30 THEN 'too_long'
       END AS fault,
       row_number() OVER (PARTITION BY cells ORDER BY loaded_date) AS place,
       row_number() OVER (PARTITION BY cells, loaded_date) AS place_in_batch
FROM parsed
