SELECT * FROM dim_sales_territory
