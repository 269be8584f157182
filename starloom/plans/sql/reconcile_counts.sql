SELECT check_name, source_count, target_count, target_count - source_count AS difference FROM (
    SELECT 'product' AS check_name, (SELECT count(*) FROM product) AS source_count,
           (SELECT count(*) FROM dim_product) AS target_count
    UNION ALL SELECT 'customer', (SELECT count(*) FROM sales_customer),
           (SELECT count(*) FROM dim_customer)
    UNION ALL SELECT 'delivery_method', (SELECT count(*) FROM ship_method),
           (SELECT count(*) FROM dim_delivery_method)
    UNION ALL SELECT 'fact',
           (SELECT count(*) FROM (SELECT DISTINCT * FROM order_detail) d
            WHERE sales_order_id IN (SELECT sales_order_id FROM order_header
                                     WHERE online_order_flag)),
           (SELECT count(*) FROM fact_checked)) c
