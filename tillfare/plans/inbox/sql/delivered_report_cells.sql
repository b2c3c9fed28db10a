-- uses: header_audit, file_records
-- The records that the acceptable mobility files contribute, each as a map from column name to raw text.
SELECT map(normalized_columns, cells) AS cells, loaded_date
FROM (SELECT * FROM header_audit WHERE feed = 'mobility' AND status = 'ok') JOIN file_records USING (file_id)
WHERE number > 1 AND len(cells) = len(normalized_columns)
