WITH m AS (
    SELECT DISTINCT product_id FROM (SELECT product_id FROM product
                                     UNION ALL SELECT product_id FROM order_detail) u
    WHERE product_id IS NOT NULL
      AND product_id NOT IN (SELECT product_key FROM dim_product)
    ORDER BY product_id LIMIT 10
)
SELECT m.product_id, (SELECT count(*) FROM order_detail d WHERE d.product_id = m.product_id)
           AS line_count
FROM m
