WITH s AS (
    SELECT sales_territory_key, order_date_key // 10000 AS order_year,
           sum(quantity * transaction_price) AS revenue
    FROM fact_online_sales GROUP BY 1, 2
), g AS (
    SELECT t.sales_territory_key, y.order_year,
           coalesce((SELECT sum(s.revenue) FROM s
                     WHERE s.order_year = y.order_year
                       AND s.sales_territory_key IS NOT DISTINCT FROM t.sales_territory_key), 0)
               ::DECIMAL(38, 2) AS revenue
    FROM (SELECT DISTINCT sales_territory_key FROM s) t,
         (SELECT unnest(generate_series(min(order_year), max(order_year))) AS order_year FROM s) y
), p AS (
    SELECT *, lag(revenue) OVER (PARTITION BY sales_territory_key ORDER BY order_year)
               AS prev_year_revenue FROM g
)
SELECT p.sales_territory_key, d.sales_territory_name, p.order_year, p.revenue,
       p.prev_year_revenue,
       CASE WHEN p.prev_year_revenue <> 0
            THEN p.revenue::DOUBLE / p.prev_year_revenue::DOUBLE - 1 END AS yoy_growth
FROM p LEFT JOIN dim_sales_territory d ON d.sales_territory_key = p.sales_territory_key
