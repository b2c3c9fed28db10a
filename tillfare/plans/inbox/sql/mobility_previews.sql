-- uses: file_headers, file_records
SELECT file_id, file_name,
       count(*) FILTER (len(cells) = len(header)) AS row_count,
       count(*) FILTER (len(cells) <> len(header)) AS bad_records,
       len(header)::INT AS column_count, header AS column_names,
       coalesce(list(cells ORDER BY number) FILTER (len(cells) = len(header)), [])[:5] AS preview
FROM file_headers LEFT JOIN (SELECT file_id, number, cells FROM file_records WHERE number > 1) USING (file_id)
WHERE feed = 'mobility'
GROUP BY file_id, file_name, header
