WITH g AS (
    SELECT dm.delivery_method_name, count(DISTINCT f.order_key) AS orders,
           coalesce(sum(f.delivery_cost), 0)::DECIMAL(38, 2) AS delivery_cost,
           coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue
    FROM fact_online_sales f
    LEFT JOIN dim_delivery_method dm ON f.delivery_method_key = dm.delivery_method_key
    GROUP BY 1
)
SELECT *, CASE WHEN revenue <> 0 THEN delivery_cost::DOUBLE / revenue::DOUBLE END AS cost_ratio
FROM g
