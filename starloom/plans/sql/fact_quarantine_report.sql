WITH faults AS (
    SELECT 'customer_key' AS reason, order_key FROM fact_candidates
    WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)
    UNION ALL
    SELECT 'product_key', order_key FROM fact_candidates
    WHERE product_key NOT IN (SELECT product_key FROM dim_product)
    UNION ALL
    SELECT 'sales_territory_key', order_key FROM fact_candidates
    WHERE sales_territory_key NOT IN (SELECT sales_territory_key FROM dim_sales_territory)
    UNION ALL
    SELECT 'delivery_method_key', order_key FROM fact_candidates
    WHERE delivery_method_key NOT IN (SELECT delivery_method_key FROM dim_delivery_method)
    UNION ALL
    SELECT 'money', order_key FROM fact_candidates
    WHERE abs(catalog_price) >= 100000 OR abs(discount_amount) >= 100000
       OR abs(transaction_price) >= 100000 OR abs(delivery_cost) >= 100000
       OR abs(product_cost) >= 1000000 OR discount_pctg NOT BETWEEN -32768 AND 32767
)
SELECT reason, order_key, count(*) AS line_count,
       (sum(count(*)) OVER (PARTITION BY reason))::BIGINT AS reason_lines,
       count(*) OVER (PARTITION BY reason) AS reason_orders
FROM faults GROUP BY reason, order_key
