-- uses: clean_orders, order_lines
SELECT 'retail_clean_orders' AS dataset, count(*) AS row_count, NULL::DECIMAL(22, 2) AS total_sales FROM clean_orders
UNION ALL
SELECT unnest(['retail_clean_lines', 'retail_order_enriched', 'retail_monthly_kpi',
               'retail_customer_segments', 'retail_product_performance']),
       unnest([count(*), count(*), count(DISTINCT date_trunc('month', order_date)),
               count(DISTINCT customer_name), count(DISTINCT [category, sub_category])]),
       sum(amount)::DECIMAL(22, 2)
FROM order_lines
