WITH orders AS (
    SELECT customer_key, order_key, order_date_key, count(*) AS lines,
           coalesce(sum(quantity * transaction_price), 0)::DECIMAL(38, 2) AS revenue
    FROM fact_online_sales GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_key
                                 ORDER BY order_date_key, order_key) AS rn
    FROM orders
)
SELECT customer_key, order_key, strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE AS order_date,
       lines, revenue
FROM ranked WHERE rn = 1
