WITH g AS (
    SELECT f.product_key, sum(f.quantity)::BIGINT AS quantity,
           coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue,
           coalesce(sum(f.quantity * coalesce(f.product_cost, 0)), 0)::DECIMAL(38, 2) AS cost
    FROM fact_online_sales f GROUP BY 1
)
SELECT g.product_key, p.product_name, g.quantity, g.revenue, g.cost,
       (g.revenue - g.cost)::DECIMAL(38, 2) AS margin,
       CASE WHEN g.revenue <> 0 THEN (g.revenue - g.cost)::DOUBLE / g.revenue::DOUBLE END
           AS margin_pct
FROM g LEFT JOIN dim_product p ON g.product_key = p.product_key
