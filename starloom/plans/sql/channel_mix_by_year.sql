WITH g AS (
    SELECT year(order_date)::INTEGER AS order_year,
           CASE WHEN online_order_flag THEN 'Online'
                WHEN NOT online_order_flag THEN 'In-Store' ELSE 'Unknown' END AS channel,
           count(*) AS orders, coalesce(sum(sub_total), 0)::DECIMAL(38, 4) AS sub_total
    FROM (SELECT DISTINCT * FROM order_header) h GROUP BY 1, 2
)
SELECT *, orders::DOUBLE / sum(orders) OVER (PARTITION BY order_year) AS share_of_orders FROM g
