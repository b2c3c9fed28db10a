-- uses: first_line_copies
SELECT * EXCLUDE (received_date) FROM first_line_copies
