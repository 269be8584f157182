SELECT 'order_header' AS table_name, (SELECT count(*) FROM order_header) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_header)) AS rows_out,
       (SELECT count(*) FROM order_header)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_header)) AS repeats_removed,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_header) d
        WHERE sales_order_id IN (SELECT sales_order_id FROM (SELECT DISTINCT * FROM order_header)
                                 GROUP BY 1 HAVING count(*) > 1)) AS key_conflicts
UNION ALL
SELECT 'order_detail', (SELECT count(*) FROM order_detail),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_detail)),
       (SELECT count(*) FROM order_detail)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_detail)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_detail) d
        WHERE sales_order_detail_id IN (SELECT sales_order_detail_id
                                        FROM (SELECT DISTINCT * FROM order_detail)
                                        GROUP BY 1 HAVING count(*) > 1))
