SELECT 'dim_geography' AS table_name, count(*) AS row_count FROM dim_geography
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_online_sales', count(*) FROM fact_online_sales
