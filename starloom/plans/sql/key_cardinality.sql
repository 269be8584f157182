SELECT 'order_header' AS table_name, count(*) AS row_count,
       count(DISTINCT sales_order_id) AS distinct_keys,
       count(*) FILTER (WHERE sales_order_id IS NULL) AS null_keys FROM order_header
UNION ALL SELECT 'order_detail', count(*), count(DISTINCT sales_order_detail_id),
       count(*) FILTER (WHERE sales_order_detail_id IS NULL) FROM order_detail
UNION ALL SELECT 'product', count(*), count(DISTINCT product_id),
       count(*) FILTER (WHERE product_id IS NULL) FROM product
UNION ALL SELECT 'product_cost_history', count(*),
       count(DISTINCT (product_id, start_date))
           FILTER (WHERE product_id IS NOT NULL AND start_date IS NOT NULL),
       count(*) FILTER (WHERE product_id IS NULL OR start_date IS NULL) FROM product_cost_history
UNION ALL SELECT 'product_subcategory', count(*), count(DISTINCT product_subcategory_id),
       count(*) FILTER (WHERE product_subcategory_id IS NULL) FROM product_subcategory
UNION ALL SELECT 'credit_card', count(*), count(DISTINCT credit_card_id),
       count(*) FILTER (WHERE credit_card_id IS NULL) FROM credit_card
UNION ALL SELECT 'sales_customer', count(*), count(DISTINCT customer_id),
       count(*) FILTER (WHERE customer_id IS NULL) FROM sales_customer
UNION ALL SELECT 'address', count(*), count(DISTINCT address_id),
       count(*) FILTER (WHERE address_id IS NULL) FROM address
UNION ALL SELECT 'state_province', count(*), count(DISTINCT state_province_id),
       count(*) FILTER (WHERE state_province_id IS NULL) FROM state_province
UNION ALL SELECT 'country_region', count(*), count(DISTINCT country_region_code),
       count(*) FILTER (WHERE country_region_code IS NULL) FROM country_region
UNION ALL SELECT 'sales_territory', count(*), count(DISTINCT territory_id),
       count(*) FILTER (WHERE territory_id IS NULL) FROM sales_territory
UNION ALL SELECT 'ship_method', count(*), count(DISTINCT ship_method_id),
       count(*) FILTER (WHERE ship_method_id IS NULL) FROM ship_method
