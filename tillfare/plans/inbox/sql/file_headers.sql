-- uses: file_records
SELECT file_id, feed, file_name, coalesce(cells, []) AS header
FROM inbox_files LEFT JOIN (SELECT file_id, cells FROM file_records WHERE number = 1) USING (file_id)
