WITH g AS (
    SELECT (f.order_date_key // 10000)::SMALLINT AS calendar_year, pm.payment_method_name,
           count(DISTINCT f.order_key) AS orders,
           coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue
    FROM fact_online_sales f
    LEFT JOIN dim_payment_method pm ON f.payment_method_key = pm.payment_method_key
    GROUP BY 1, 2
)
SELECT *, revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY calendar_year))::DOUBLE AS share
FROM g
