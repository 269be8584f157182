WITH h AS (SELECT DISTINCT * FROM order_header WHERE online_order_flag),
a AS (
    SELECT sub_total,
           date_diff('day', order_date::DATE, (SELECT max(order_date)::DATE FROM h)) AS age
    FROM h WHERE ship_date IS NULL
)
SELECT CASE WHEN age BETWEEN 0 AND 7 THEN '0-7' WHEN age BETWEEN 8 AND 30 THEN '8-30'
            WHEN age BETWEEN 31 AND 90 THEN '31-90' ELSE '91+' END AS age_bucket,
       count(*) AS open_orders, coalesce(sum(sub_total), 0)::DECIMAL(38, 4) AS open_value
FROM a WHERE age >= 0 GROUP BY 1
