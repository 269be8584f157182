SELECT p.product_id::INTEGER AS product_key,
       trim(p.product_number) AS product_code,
       trim(p.name) AS product_name,
       s.product_subcategory_id::SMALLINT AS subcategory_key,
       s.name AS subcategory_name,
       s.product_category_id::SMALLINT AS category_key,
       s.category_name
FROM product p
LEFT JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
