WITH items AS (SELECT DISTINCT order_key, product_key FROM fact_online_sales),
pairs AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
    FROM items a JOIN items b ON a.order_key = b.order_key AND a.product_key < b.product_key
    GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY orders DESC, product_a, product_b))::INTEGER AS rank,
       product_a, product_b, orders
FROM pairs ORDER BY orders DESC, product_a, product_b LIMIT 100
