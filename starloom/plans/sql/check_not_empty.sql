SELECT table_name, row_count, row_count > 0 AS passed FROM (
    SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
    UNION ALL SELECT 'dim_order_channel', count(*) FROM dim_order_channel
    UNION ALL SELECT 'dim_sales_territory', count(*) FROM dim_sales_territory
    UNION ALL SELECT 'dim_delivery_method', count(*) FROM dim_delivery_method
    UNION ALL SELECT 'dim_payment_method', count(*) FROM dim_payment_method
    UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'fact_online_sales', count(*) FROM fact_online_sales) c
