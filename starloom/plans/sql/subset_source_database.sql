WITH customers AS (SELECT * FROM sales_customer WHERE customer_id % 10 = 0),
orders AS (SELECT * FROM order_header WHERE customer_id % 10 = 0)
SELECT 'sales_customer' AS table_name, (SELECT count(*) FROM sales_customer) AS source_count,
       (SELECT count(*) FROM customers) AS row_count
UNION ALL
SELECT 'order_header', (SELECT count(*) FROM order_header), (SELECT count(*) FROM orders)
UNION ALL
SELECT 'order_detail', count(*), count(*) FILTER (
    sales_order_id IN (SELECT sales_order_id FROM orders)) FROM order_detail
UNION ALL
SELECT 'credit_card', count(*), count(*) FILTER (
    credit_card_id IN (SELECT credit_card_id FROM orders)) FROM credit_card
UNION ALL
SELECT 'address', count(*), count(*) FILTER (
    business_entity_id IN (SELECT person_id FROM customers)) FROM address
UNION ALL SELECT 'product', count(*), count(*) FROM product
UNION ALL SELECT 'product_cost_history', count(*), count(*) FROM product_cost_history
UNION ALL SELECT 'product_subcategory', count(*), count(*) FROM product_subcategory
UNION ALL SELECT 'state_province', count(*), count(*) FROM state_province
UNION ALL SELECT 'country_region', count(*), count(*) FROM country_region
UNION ALL SELECT 'sales_territory', count(*), count(*) FROM sales_territory
UNION ALL SELECT 'ship_method', count(*), count(*) FROM ship_method
