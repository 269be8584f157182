WITH h AS (SELECT DISTINCT sales_order_id, sub_total FROM order_header),
l AS (
    SELECT sales_order_id, sum(coalesce(line_total, 0))::DECIMAL(38, 6) AS line_sum
    FROM (SELECT DISTINCT * FROM order_detail) d GROUP BY 1
)
SELECT h.sales_order_id, h.sub_total, l.line_sum,
       (h.sub_total - l.line_sum)::DECIMAL(38, 6) AS difference
FROM h JOIN l USING (sales_order_id)
WHERE round(h.sub_total, 4) <> round(l.line_sum, 4)
