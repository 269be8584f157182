SELECT * FROM dim_customer
WHERE customer_key NOT IN (SELECT customer_key FROM fact_online_sales WHERE customer_key IS NOT NULL)
