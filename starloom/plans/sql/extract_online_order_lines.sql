SELECT sales_order_number AS order_key, order_line_number::INTEGER AS order_line_number,
       customer_id, product_id, territory_id, ship_method_id, card_type, order_date,
       ship_date, order_qty, unit_price, unit_price_discount, line_total, freight,
       sub_total, product_cost
FROM costed_lines
