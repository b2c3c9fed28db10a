-- uses: file_headers
WITH named AS (
    SELECT *,
           [replace(regexp_replace(lower(trim(coalesce(cell, ''), ' ')), '[ /]', '_', 'g'), '%', 'percent')
            FOR cell IN header] AS normalized_columns,
           CASE WHEN header = [] THEN []
                WHEN feed = 'orders' THEN ['Order ID', 'Order Date', 'CustomerName', 'State', 'City']
                WHEN feed = 'details'
                    THEN ['Order ID', 'Amount', 'Profit', 'Quantity', 'Category', 'Sub-Category', 'PaymentMode']
                WHEN feed = 'mobility'
                    THEN ['month_year', 'license_class', 'trips_per_day', 'farebox_per_day', 'unique_drivers',
                          'unique_vehicles', 'vehicles_per_day', 'avg_hours_per_day_per_vehicle',
                          'avg_minutes_per_trip', 'trips_per_day_shared']
                ELSE []
           END AS required
    FROM file_headers
)
SELECT file_id, feed, normalized_columns,
       list_sort([name FOR name IN required
                  IF NOT list_contains(IF(feed = 'mobility', normalized_columns, header), name)]) AS missing_columns,
       CASE WHEN header = [] THEN 'empty'
            WHEN missing_columns <> [] THEN 'missing_columns'
            WHEN list_unique(normalized_columns) < len(header) THEN 'collision'
            ELSE 'ok'
       END AS status
FROM named
