WITH c AS (SELECT * FROM fact_candidates),
o AS (
    SELECT 'customer_key' AS fk_column, customer_key::BIGINT AS key_value FROM c
    WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)
    UNION ALL SELECT 'product_key', product_key FROM c
    WHERE product_key NOT IN (SELECT product_key FROM dim_product)
    UNION ALL SELECT 'sales_territory_key', sales_territory_key FROM c
    WHERE sales_territory_key IS NOT NULL
      AND sales_territory_key NOT IN (SELECT sales_territory_key FROM dim_sales_territory)
    UNION ALL SELECT 'channel_key', channel_key FROM c
    WHERE channel_key NOT IN (SELECT order_channel_key FROM dim_order_channel)
    UNION ALL SELECT 'payment_method_key', payment_method_key FROM c
    WHERE payment_method_key IS NOT NULL
      AND payment_method_key NOT IN (SELECT payment_method_key FROM dim_payment_method)
    UNION ALL SELECT 'delivery_method_key', delivery_method_key FROM c
    WHERE delivery_method_key IS NOT NULL
      AND delivery_method_key NOT IN (SELECT delivery_method_key FROM dim_delivery_method)
    UNION ALL SELECT 'order_date_key', order_date_key FROM c
    WHERE order_date_key NOT IN (SELECT date_key FROM dim_date)
    UNION ALL SELECT 'ship_date_key', ship_date_key FROM c
    WHERE ship_date_key IS NOT NULL AND ship_date_key NOT IN (SELECT date_key FROM dim_date)
)
SELECT fk_column, key_value, count(*) AS line_count FROM o GROUP BY 1, 2
