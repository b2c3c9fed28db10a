-- uses: file_records
WITH files AS (
    SELECT min(file_id) AS file_id, feed, file_name, min(loaded_date) AS loaded_date, count(*) AS deliveries
    FROM inbox_files
    WHERE feed IN ('orders', 'details')
    GROUP BY feed, file_name, csv_text
),
records AS (SELECT file_id, len(cells) = IF(feed = 'orders', 5, 7) AS fits FROM file_records WHERE number > 1)
SELECT files.*, count(*) FILTER (fits) AS staged_rows, count(*) FILTER (NOT fits) AS bad_records
FROM files LEFT JOIN records USING (file_id)
GROUP BY ALL
