SELECT DISTINCT sales_order_id, sales_order_number, order_date, ship_date,
       date_diff('day', ship_date::DATE, order_date::DATE)::INTEGER AS days_early
FROM (SELECT DISTINCT * FROM order_header) h
WHERE online_order_flag AND ship_date < order_date
