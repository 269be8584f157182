last_header AS (
    SELECT * FROM order_header_change WHERE operation IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY change_id DESC) = 1
),
last_detail AS (
    SELECT * FROM order_detail_change WHERE operation IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY change_id DESC) = 1
),
order_header AS (
    SELECT * FROM main.order_header
    WHERE sales_order_id NOT IN (SELECT sales_order_id FROM last_header)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, operation) FROM last_header WHERE operation <> 'delete'
),
order_detail AS (
    SELECT * FROM main.order_detail
    WHERE sales_order_detail_id NOT IN (SELECT sales_order_detail_id FROM last_detail)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, operation) FROM last_detail WHERE operation <> 'delete'
)
