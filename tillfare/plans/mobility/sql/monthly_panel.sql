-- uses: typed_reports
SELECT DISTINCT * EXCLUDE (loaded_date) FROM typed_reports
