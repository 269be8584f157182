SELECT CASE grouping(t.country_name, t.sales_territory_name)
            WHEN 0 THEN 'territory' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       t.country_name, t.sales_territory_name, count(*) AS lines,
       coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue
FROM fact_online_sales f
LEFT JOIN dim_sales_territory t ON f.sales_territory_key = t.sales_territory_key
GROUP BY ROLLUP (t.country_name, t.sales_territory_name)
