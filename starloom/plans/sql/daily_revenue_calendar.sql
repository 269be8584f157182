WITH d AS (
    SELECT order_date_key, count(DISTINCT order_key) AS orders, count(*) AS lines,
           sum(quantity * transaction_price) AS revenue
    FROM fact_online_sales GROUP BY 1
)
SELECT c.date_key, c.full_date, coalesce(d.orders, 0) AS orders, coalesce(d.lines, 0) AS lines,
       coalesce(d.revenue, 0)::DECIMAL(38, 2) AS revenue
FROM dim_date c LEFT JOIN d ON c.date_key = d.order_date_key
WHERE c.date_key BETWEEN (SELECT min(order_date_key) FROM d) AND (SELECT max(order_date_key) FROM d)
