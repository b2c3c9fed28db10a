SELECT *,
       coalesce(list_bool_or(
           [NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') FOR cell IN [amount, profit, quantity]]
       ), false) AS non_numeric,
       coalesce(list_bool_or(
           [regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') AND (cell[1] = '-' OR NOT regexp_matches(cell, '[1-9]'))
            FOR cell IN [amount, quantity]]
       ), false) AS non_positive
FROM stg_details
