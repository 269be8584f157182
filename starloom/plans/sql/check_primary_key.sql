WITH k AS (
    SELECT 'order_header' AS table_name, coalesce(sales_order_id::VARCHAR, '') AS key_text,
           count(*) AS row_count, bool_or(sales_order_id IS NULL) AS has_null
    FROM order_header GROUP BY sales_order_id
    UNION ALL SELECT 'order_detail', coalesce(sales_order_detail_id::VARCHAR, ''), count(*),
           bool_or(sales_order_detail_id IS NULL) FROM order_detail GROUP BY sales_order_detail_id
    UNION ALL SELECT 'product', coalesce(product_id::VARCHAR, ''), count(*),
           bool_or(product_id IS NULL) FROM product GROUP BY product_id
    UNION ALL SELECT 'product_cost_history',
           coalesce(product_id::VARCHAR, '') || '|'
               || coalesce(strftime(start_date, '%Y-%m-%d %H:%M:%S.%f'), ''),
           count(*), bool_or(product_id IS NULL OR start_date IS NULL)
           FROM product_cost_history GROUP BY product_id, start_date
    UNION ALL SELECT 'product_subcategory', coalesce(product_subcategory_id::VARCHAR, ''),
           count(*), bool_or(product_subcategory_id IS NULL)
           FROM product_subcategory GROUP BY product_subcategory_id
    UNION ALL SELECT 'credit_card', coalesce(credit_card_id::VARCHAR, ''), count(*),
           bool_or(credit_card_id IS NULL) FROM credit_card GROUP BY credit_card_id
    UNION ALL SELECT 'sales_customer', coalesce(customer_id::VARCHAR, ''), count(*),
           bool_or(customer_id IS NULL) FROM sales_customer GROUP BY customer_id
    UNION ALL SELECT 'address', coalesce(address_id::VARCHAR, ''), count(*),
           bool_or(address_id IS NULL) FROM address GROUP BY address_id
    UNION ALL SELECT 'state_province', coalesce(state_province_id::VARCHAR, ''), count(*),
           bool_or(state_province_id IS NULL) FROM state_province GROUP BY state_province_id
    UNION ALL SELECT 'country_region', coalesce(country_region_code, ''), count(*),
           bool_or(country_region_code IS NULL) FROM country_region GROUP BY country_region_code
    UNION ALL SELECT 'sales_territory', coalesce(territory_id::VARCHAR, ''), count(*),
           bool_or(territory_id IS NULL) FROM sales_territory GROUP BY territory_id
    UNION ALL SELECT 'ship_method', coalesce(ship_method_id::VARCHAR, ''), count(*),
           bool_or(ship_method_id IS NULL) FROM ship_method GROUP BY ship_method_id
)
SELECT table_name, key_text, row_count FROM k WHERE row_count > 1 OR has_null
