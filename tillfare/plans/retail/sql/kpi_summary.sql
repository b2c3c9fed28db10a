-- uses: clean_orders, clean_lines
SELECT 'Total Sales' AS kpi, sum(amount)::VARCHAR AS value FROM clean_lines
UNION ALL SELECT 'Total Profit', sum(profit)::VARCHAR FROM clean_lines
UNION ALL SELECT 'Total Quantity', sum(quantity)::VARCHAR FROM clean_lines
UNION ALL SELECT kpi, count(DISTINCT member)::VARCHAR
FROM unnest(['Total Orders', 'Categories', 'Sub-Categories', 'Unique Customers', 'States Covered']) AS wanted(kpi)
LEFT JOIN (SELECT unnest(['Total Orders', 'Categories', 'Sub-Categories']) AS kpi,
                  unnest([order_id, category, sub_category]) AS member
           FROM clean_lines
           UNION ALL
           SELECT unnest(['Unique Customers', 'States Covered']), unnest([customer_name, state])
           FROM clean_orders) USING (kpi)
GROUP BY kpi
