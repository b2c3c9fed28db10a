-- uses: first_line_copies, first_order_versions
SELECT first_line_copies.*, CASE WHEN loaded_date < received_date THEN received_date ELSE loaded_date END AS booked_date
FROM first_line_copies LEFT JOIN first_order_versions USING (order_id)
