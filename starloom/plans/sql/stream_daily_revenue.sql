SELECT order_date_key, count(DISTINCT order_key) AS orders, count(*) AS lines,
       coalesce(sum(quantity * transaction_price), 0)::DECIMAL(38, 2) AS revenue
FROM fact_online_sales GROUP BY order_date_key
