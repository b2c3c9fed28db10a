-- uses: valid_lines, clean_orders
SELECT * FROM valid_lines SEMI JOIN clean_orders USING (order_id)
