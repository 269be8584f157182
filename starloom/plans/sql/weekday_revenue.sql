WITH g AS (
    SELECT c.day_number_of_week, c.day_name_of_week, c.is_weekend, count(*) AS lines,
           coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue
    FROM fact_online_sales f LEFT JOIN dim_date c ON f.order_date_key = c.date_key
    GROUP BY 1, 2, 3
)
SELECT *, revenue::DOUBLE / (SELECT sum(revenue) FROM g)::DOUBLE AS revenue_share FROM g
