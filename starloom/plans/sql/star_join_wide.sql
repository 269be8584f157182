SELECT f.order_key, f.order_line_number, od.full_date AS order_date, sd.full_date AS ship_date,
       c.first_name, c.last_name, p.product_name, p.category_name, t.sales_territory_name,
       t.country_name, ch.channel_name, pm.payment_method_name, dm.delivery_method_name,
       f.quantity, f.transaction_price, f.delivery_cost
FROM fact_online_sales f
LEFT JOIN dim_date od ON f.order_date_key = od.date_key
LEFT JOIN dim_date sd ON f.ship_date_key = sd.date_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_sales_territory t ON f.sales_territory_key = t.sales_territory_key
LEFT JOIN dim_order_channel ch ON f.channel_key = ch.order_channel_key
LEFT JOIN dim_payment_method pm ON f.payment_method_key = pm.payment_method_key
LEFT JOIN dim_delivery_method dm ON f.delivery_method_key = dm.delivery_method_key
