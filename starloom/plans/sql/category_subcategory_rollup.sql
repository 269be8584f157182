SELECT CASE grouping(p.category_name, p.subcategory_name)
            WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       p.category_name, p.subcategory_name, coalesce(sum(f.quantity), 0)::BIGINT AS quantity,
       count(*) AS lines,
       coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue
FROM fact_online_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
GROUP BY ROLLUP (p.category_name, p.subcategory_name)
