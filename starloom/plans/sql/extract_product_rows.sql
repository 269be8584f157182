SELECT p.product_id, p.product_number, p.name AS product_name, s.product_subcategory_id,
       s.name AS subcategory_name, s.product_category_id, s.category_name
FROM product p
LEFT JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
