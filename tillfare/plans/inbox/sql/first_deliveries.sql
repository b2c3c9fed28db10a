-- uses: staged_records, ingested_files
-- The records of each file once, under the date of its earliest delivery.
SELECT staged_records.* REPLACE (ingested_files.loaded_date AS loaded_date)
FROM staged_records JOIN ingested_files USING (file_id)
