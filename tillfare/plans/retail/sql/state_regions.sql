-- The states of each region, and whether the regional sales report places them there too.
SELECT unnest(states) AS state, region, in_sales_report
FROM (VALUES ('North', true, ['Uttar Pradesh', 'Delhi', 'Punjab', 'Rajasthan', 'Haryana']),
             ('North', false, ['Himachal Pradesh', 'Uttarakhand', 'Jammu & Kashmir']),
             ('West', true, ['Maharashtra', 'Gujarat', 'Goa']),
             ('Central', true, ['Madhya Pradesh', 'Chhattisgarh']),
             ('South', true, ['Karnataka', 'Tamil Nadu', 'Andhra Pradesh', 'Telangana', 'Kerala']),
             ('East', true, ['West Bengal', 'Odisha', 'Bihar']),
             ('East', false, ['Jharkhand']),
             ('Northeast', false, ['Assam'])) AS listed(region, in_sales_report, states)
