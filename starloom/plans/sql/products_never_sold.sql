SELECT product_key, product_code, product_name, category_name FROM dim_product
WHERE product_key NOT IN (SELECT product_key FROM fact_online_sales)
