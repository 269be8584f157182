SELECT 'order_header' AS table_name, count(*) AS row_count FROM order_header
UNION ALL SELECT 'order_detail', count(*) FROM order_detail
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'product_cost_history', count(*) FROM product_cost_history
UNION ALL SELECT 'product_subcategory', count(*) FROM product_subcategory
UNION ALL SELECT 'credit_card', count(*) FROM credit_card
UNION ALL SELECT 'sales_customer', count(*) FROM sales_customer
UNION ALL SELECT 'address', count(*) FROM address
UNION ALL SELECT 'state_province', count(*) FROM state_province
UNION ALL SELECT 'country_region', count(*) FROM country_region
UNION ALL SELECT 'sales_territory', count(*) FROM sales_territory
UNION ALL SELECT 'ship_method', count(*) FROM ship_method
