SELECT (f.order_date_key // 10000)::SMALLINT AS calendar_year, p.category_name,
       t.sales_territory_name,
       coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue,
       count(*) AS lines, avg(f.catalog_price::DOUBLE) AS avg_catalog_price,
       avg(f.discount_pctg::DOUBLE) AS avg_discount_pctg
FROM fact_online_sales f
LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_sales_territory t ON f.sales_territory_key = t.sales_territory_key
GROUP BY 1, 2, 3
