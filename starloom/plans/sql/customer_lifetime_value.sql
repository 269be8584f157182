SELECT customer_key, count(DISTINCT order_key) AS orders, count(*) AS lines,
       coalesce(sum(quantity * transaction_price), 0)::DECIMAL(38, 2) AS revenue,
       strptime(min(order_date_key)::VARCHAR, '%Y%m%d')::DATE AS first_order_date,
       strptime(max(order_date_key)::VARCHAR, '%Y%m%d')::DATE AS last_order_date
FROM fact_online_sales GROUP BY customer_key
