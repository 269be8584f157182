WITH s AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           date_diff('day', order_date::DATE, ship_date::DATE) AS lag
    FROM (SELECT DISTINCT * FROM order_header) h
    WHERE online_order_flag AND ship_date IS NOT NULL
)
SELECT order_month, count(*) AS shipped_orders, avg(lag)::DOUBLE AS avg_lag_days,
       min(lag)::INTEGER AS min_lag_days, max(lag)::INTEGER AS max_lag_days,
       quantile_disc(lag, 0.5)::INTEGER AS median_lag_days
FROM s GROUP BY 1
