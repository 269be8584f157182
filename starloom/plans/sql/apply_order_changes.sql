SELECT * FROM fact_online_sales
