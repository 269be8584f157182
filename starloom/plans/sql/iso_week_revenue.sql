SELECT c.calendar_year, c.week_number_of_year, count(DISTINCT f.order_key) AS orders,
       count(*) AS lines,
       coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue
FROM fact_online_sales f LEFT JOIN dim_date c ON f.order_date_key = c.date_key
GROUP BY 1, 2
