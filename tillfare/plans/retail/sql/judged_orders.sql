-- Every staged order with its fault, cleaned values, and place among the rows of its id.
WITH parsed AS (
    SELECT *,
           [order_id, order_date, customer_name, state, city] AS cells,
           upper(trim(order_id, ' ')) AS id,
           CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(trim(order_date, ' '), '%d-%m-%Y')::DATE END AS day,
           [trim(text, ' ') FOR text IN [customer_name, state, city]] AS names
    FROM stg_orders
)
SELECT id, day, cells, loaded_date,
       [array_to_string(
           [upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(name, '[\pL\pN]+|[^\pL\pN]+')], ''
        ) FOR name IN names] AS titled,
       CASE WHEN list_bool_or([coalesce(trim(cell, ' '), '') = '' FOR cell IN cells]) THEN 'blank_field'
            WHEN day IS NULL OR year(day) < 1 THEN 'bad_date'
            WHEN length(id) > 20 OR list_max([length(name) FOR name IN names]) > 100 THEN 'too_long'
       END AS fault,
       row_number() OVER (PARTITION BY id ORDER BY order_id, order_date, customer_name, state, city) AS place,
       row_number() OVER (
           PARTITION BY id, loaded_date ORDER BY order_id, order_date, customer_name, state, city
       ) AS place_in_batch
FROM parsed
