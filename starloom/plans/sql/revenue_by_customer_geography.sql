SELECT g.country_name, g.city_name, count(DISTINCT f.customer_key) AS customers,
       count(DISTINCT f.order_key) AS orders,
       coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue
FROM fact_online_sales f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_geography g ON c.geography_key = g.geography_key
GROUP BY 1, 2
