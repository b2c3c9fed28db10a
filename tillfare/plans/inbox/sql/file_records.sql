-- Every record of every file, the header being number 1.
SELECT file_id, feed, loaded_date, number,
       [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE nullif(cell, '') END
        FOR cell IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS number
      FROM (SELECT file_id, feed, loaded_date,
                   regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM inbox_files))
