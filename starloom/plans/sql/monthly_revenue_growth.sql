WITH m AS (
    SELECT date_trunc('month', strptime(order_date_key::VARCHAR, '%Y%m%d'))::DATE AS order_month,
           sum(quantity * transaction_price) AS revenue
    FROM fact_online_sales GROUP BY 1
), spine AS (
    SELECT unnest(generate_series((SELECT min(order_month) FROM m)::TIMESTAMP,
                                  (SELECT max(order_month) FROM m)::TIMESTAMP,
                                  INTERVAL 1 MONTH))::DATE AS order_month
), r AS (
    SELECT s.order_month, coalesce(m.revenue, 0)::DECIMAL(38, 2) AS revenue
    FROM spine s LEFT JOIN m USING (order_month)
), l AS (
    SELECT order_month, revenue,
           lag(revenue, 1) OVER (ORDER BY order_month) AS prev_month_revenue,
           lag(revenue, 12) OVER (ORDER BY order_month) AS prev_year_revenue
    FROM r
)
SELECT order_month, revenue, prev_month_revenue,
       CASE WHEN prev_month_revenue <> 0
            THEN revenue::DOUBLE / prev_month_revenue::DOUBLE - 1 END AS mom_growth,
       prev_year_revenue,
       CASE WHEN prev_year_revenue <> 0
            THEN revenue::DOUBLE / prev_year_revenue::DOUBLE - 1 END AS yoy_growth
FROM l
