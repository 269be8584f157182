WITH d AS (
    SELECT DISTINCT customer_key, strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE AS d
    FROM fact_online_sales
), g AS (
    SELECT customer_key, d,
           date_diff('day', lag(d) OVER (PARTITION BY customer_key ORDER BY d), d) AS gap
    FROM d
)
SELECT customer_key, count(*) AS order_days,
       date_diff('day', min(d), max(d))::DOUBLE / (count(*) - 1) AS avg_gap_days,
       max(gap)::INTEGER AS max_gap_days
FROM g GROUP BY customer_key HAVING count(*) >= 2
