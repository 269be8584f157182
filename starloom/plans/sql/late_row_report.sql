WITH h AS (SELECT DISTINCT * FROM order_header),
hc AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(*) FILTER (WHERE modified_date > coalesce(ship_date, order_date) + INTERVAL 14 DAY)
               AS late_headers,
           count(*) AS headers
    FROM h GROUP BY 1
), lc AS (
    SELECT date_trunc('month', o.order_date)::DATE AS order_month,
           count(*) FILTER (WHERE d.modified_date > o.order_date + INTERVAL 14 DAY) AS late_lines,
           count(*) AS lines
    FROM (SELECT DISTINCT * FROM order_detail) d
    JOIN (SELECT DISTINCT sales_order_id, order_date FROM h) o USING (sales_order_id)
    GROUP BY 1
)
SELECT coalesce(hc.order_month, lc.order_month) AS order_month,
       coalesce(late_headers, 0) AS late_headers, coalesce(late_lines, 0) AS late_lines,
       coalesce(headers, 0) AS headers, coalesce(lines, 0) AS lines
FROM hc FULL JOIN lc ON hc.order_month = lc.order_month
