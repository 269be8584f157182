SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'fact_online_sales', 0
