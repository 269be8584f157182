SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id,
       CASE WHEN sales_order_id NOT IN (SELECT sales_order_id FROM order_header) THEN 'no order'
            ELSE 'no product' END AS reason
FROM order_detail
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM order_header)
   OR product_id NOT IN (SELECT product_id FROM product)
