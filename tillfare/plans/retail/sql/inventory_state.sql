-- uses: stock_roll_forward, product_parameters
SELECT stock_roll_forward.*,
       return_rate * floor(gross_units_sold + 1e-9) AS returned_units,
       gross_units_sold - returned_units AS net_units,
       net_units * asp * (1 + price_change) AS revenue,
       gross_units_sold * unit_cost AS cogs,
       0.08 * returned_units * asp * (1 + price_change) AS return_handling_cost,
       revenue - cogs - return_handling_cost AS profit
FROM stock_roll_forward JOIN retail_policies USING (scenario) JOIN product_parameters USING (category, sub_category)
