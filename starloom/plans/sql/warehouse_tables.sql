-- The nine warehouse tables as common table expressions over the twelve source
-- tables. {WS} stands for the set of Unicode white-space characters.
dim_date AS (
    SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_key,
           d::DATE AS full_date,
           year(d)::SMALLINT AS calendar_year,
           quarter(d)::SMALLINT AS calendar_quarter,
           month(d)::SMALLINT AS month_number_of_year,
           strftime(d, '%B') AS month_name,
           week(d)::SMALLINT AS week_number_of_year,
           dayofyear(d)::SMALLINT AS day_number_of_year,
           day(d)::SMALLINT AS day_number_of_month,
           isodow(d)::SMALLINT AS day_number_of_week,
           strftime(d, '%A') AS day_name_of_week,
           isodow(d) >= 6 AS is_weekend
    FROM (
        SELECT unnest(generate_series(
            make_date(year(lo)::INTEGER - 1, 1, 1)::TIMESTAMP,
            make_date(year(hi)::INTEGER + 1, 12, 31)::TIMESTAMP,
            INTERVAL 1 DAY)) AS d
        FROM (SELECT min(order_date) AS lo, max(coalesce(ship_date, order_date)) AS hi
              FROM order_header WHERE online_order_flag) b
        WHERE lo IS NOT NULL
    ) days
),
dim_order_channel AS (
    SELECT (CASE WHEN f THEN 1 ELSE 2 END)::SMALLINT AS order_channel_key,
           CASE WHEN f THEN 'Online' ELSE 'In-Store' END AS channel_name
    FROM (SELECT DISTINCT online_order_flag AS f FROM order_header
          WHERE online_order_flag IS NOT NULL) flags
),
dim_sales_territory AS (
    SELECT st.territory_id::SMALLINT AS sales_territory_key,
           trim(coalesce(st.name, ''), {WS}) AS sales_territory_name,
           (dense_rank() OVER (ORDER BY st.country_region_code))::SMALLINT AS country_key,
           trim(coalesce(cr.name, ''), {WS}) AS country_name,
           trim(coalesce(st.country_region_code, ''), {WS}) AS country_code
    FROM sales_territory st
    JOIN country_region cr ON st.country_region_code = cr.country_region_code
),
dim_delivery_method AS (
    SELECT ship_method_id::SMALLINT AS delivery_method_key,
           trim(coalesce(name, ''), {WS}) AS delivery_method_name
    FROM ship_method
),
dim_payment_method AS (
    SELECT 0::SMALLINT AS payment_method_key, 'None' AS payment_method_name
    UNION ALL
    SELECT (row_number() OVER (ORDER BY card_type ASC NULLS FIRST))::SMALLINT,
           trim(coalesce(card_type, ''), {WS})
    FROM (SELECT DISTINCT card_type FROM credit_card) types
),
geo_members AS (
    SELECT m.city, m.state_province_id, sp.country_region_code, sp.territory_id,
           cr.name AS country_name
    FROM (SELECT DISTINCT city, state_province_id FROM address) m
    JOIN state_province sp ON m.state_province_id = sp.state_province_id
    JOIN country_region cr ON sp.country_region_code = cr.country_region_code
),
dim_geography AS (
    SELECT (row_number() OVER (ORDER BY country_region_code ASC NULLS FIRST,
                                         city ASC NULLS FIRST,
                                         state_province_id ASC NULLS FIRST))::SMALLINT AS geography_key,
           (dense_rank() OVER (ORDER BY country_region_code))::SMALLINT AS country_key,
           trim(coalesce(country_name, ''), {WS}) AS country_name,
           trim(coalesce(country_region_code, ''), {WS}) AS country_code,
           (row_number() OVER (ORDER BY country_region_code ASC NULLS FIRST,
                                         city ASC NULLS FIRST,
                                         state_province_id ASC NULLS FIRST))::SMALLINT AS city_key,
           trim(coalesce(city, ''), {WS}) AS city_name,
           territory_id::SMALLINT AS sales_territory_key
    FROM geo_members
),
dim_product AS (
    SELECT p.product_id::INTEGER AS product_key,
           trim(coalesce(p.product_number, ''), {WS}) AS product_code,
           trim(coalesce(p.name, ''), {WS}) AS product_name,
           s.product_subcategory_id::SMALLINT AS subcategory_key,
           s.name AS subcategory_name,
           s.product_category_id::SMALLINT AS category_key,
           s.category_name AS category_name
    FROM product p
    LEFT JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
),
primary_address AS (
    SELECT * FROM (
        SELECT a.*, row_number() OVER (PARTITION BY business_entity_id
                                       ORDER BY address_type_id, address_id) AS rn
        FROM address a) ranked
    WHERE rn = 1
),
customer_address AS (
    SELECT c.customer_id, c.person_id, c.first_name, c.last_name, pa.city,
           pa.address_type_id, sp.state_province_id AS known_state,
           sp.state_province_code, sp.country_region_code
    FROM sales_customer c
    LEFT JOIN primary_address pa ON pa.business_entity_id = c.person_id
    LEFT JOIN state_province sp ON sp.state_province_id = pa.state_province_id
),
geography_lookup AS (
    SELECT lower(city_name) AS lc, lower(country_code) AS lcc, max(geography_key) AS gk
    FROM dim_geography GROUP BY 1, 2
),
dim_customer AS (
    SELECT ca.customer_id::BIGINT AS customer_key, ca.first_name, ca.last_name,
           g.gk::SMALLINT AS geography_key
    FROM customer_address ca
    LEFT JOIN geography_lookup g
      ON trim(coalesce(ca.city, ''), {WS}) <> ''
     AND trim(coalesce(ca.country_region_code, ''), {WS}) <> ''
     AND g.lc = lower(trim(ca.city, {WS}))
     AND g.lcc = lower(trim(ca.country_region_code, {WS}))
),
online_headers AS (
    SELECT DISTINCT sales_order_id, sales_order_number, customer_id, territory_id,
           ship_method_id, credit_card_id, order_date, ship_date, freight, sub_total
    FROM order_header WHERE online_order_flag
),
online_lines AS (
    SELECT h.*, d.sales_order_detail_id, d.product_id, d.order_qty, d.unit_price,
           d.unit_price_discount, d.line_total,
           coalesce(cc.card_type, 'None') AS card_type,
           row_number() OVER (PARTITION BY h.sales_order_id
                              ORDER BY d.sales_order_detail_id) AS order_line_number,
           sum(coalesce(d.line_total, 0)) OVER (PARTITION BY h.sales_order_id) AS order_total
    FROM (SELECT DISTINCT sales_order_id, sales_order_detail_id, product_id, order_qty,
                 unit_price, unit_price_discount, line_total FROM order_detail) d
    JOIN online_headers h ON d.sales_order_id = h.sales_order_id
    LEFT JOIN credit_card cc ON h.credit_card_id = cc.credit_card_id
),
costed_lines AS (
    SELECT l.*,
           coalesce(
               (SELECT pch.standard_cost FROM product_cost_history pch
                WHERE pch.product_id = l.product_id
                  AND l.order_date BETWEEN pch.start_date
                                       AND coalesce(pch.end_date, TIMESTAMP '9999-12-31')
                ORDER BY pch.start_date DESC, pch.standard_cost DESC LIMIT 1),
               p.standard_cost, 0)::DECIMAL(19, 4) AS product_cost
    FROM online_lines l LEFT JOIN product p ON p.product_id = l.product_id
),
fact_values AS (
    SELECT l.*,
           coalesce(l.unit_price::DOUBLE, 0) AS p,
           coalesce(l.unit_price_discount::DOUBLE, 0) AS d,
           coalesce(l.freight::DOUBLE, 0) AS fr,
           coalesce(l.line_total::DOUBLE, 0) AS lt,
           l.order_total::DOUBLE AS tot,
           coalesce(l.product_cost::DOUBLE, 0) AS c
    FROM costed_lines l
),
fact_candidates AS (
    SELECT v.sales_order_number AS order_key,
           v.line_total,
           v.order_line_number,
           v.customer_id AS customer_key,
           v.product_id AS product_key,
           v.territory_id AS sales_territory_key,
           1 AS channel_key,
           (SELECT max(pm.payment_method_key) FROM dim_payment_method pm
            WHERE pm.payment_method_name = coalesce(nullif(v.card_type, ''), 'None'))
               AS payment_method_key,
           v.ship_method_id AS delivery_method_key,
           (year(v.order_date) * 10000 + month(v.order_date) * 100 + day(v.order_date))::INTEGER
               AS order_date_key,
           (year(v.ship_date) * 10000 + month(v.ship_date) * 100 + day(v.ship_date))::INTEGER
               AS ship_date_key,
           v.order_qty AS quantity,
           printf('%.2f', v.p)::DECIMAL(38, 2) AS catalog_price,
           printf('%.2f', v.p * v.d)::DECIMAL(38, 2) AS discount_amount,
           printf('%.0f', v.d * 100)::BIGINT AS discount_pctg,
           printf('%.2f', v.p * (1 - v.d))::DECIMAL(38, 2) AS transaction_price,
           printf('%.2f', CASE WHEN v.tot > 0 THEN v.fr * v.lt / v.tot ELSE v.fr END)
               ::DECIMAL(38, 2) AS delivery_cost,
           printf('%.2f', v.c)::DECIMAL(38, 2) AS product_cost
    FROM fact_values v
),
fact_checked AS (
    SELECT f.*,
           (f.customer_key IS NOT NULL
                AND f.customer_key NOT IN (SELECT customer_key FROM dim_customer))
           OR (f.product_key NOT IN (SELECT product_key FROM dim_product))
           OR (f.sales_territory_key IS NOT NULL
                AND f.sales_territory_key NOT IN (SELECT sales_territory_key FROM dim_sales_territory))
           OR (f.delivery_method_key IS NOT NULL
                AND f.delivery_method_key NOT IN (SELECT delivery_method_key FROM dim_delivery_method))
           OR (f.order_date_key NOT IN (SELECT date_key FROM dim_date))
           OR (f.ship_date_key IS NOT NULL
                AND f.ship_date_key NOT IN (SELECT date_key FROM dim_date))
           OR abs(f.catalog_price) >= 100000 OR abs(f.discount_amount) >= 100000
           OR abs(f.transaction_price) >= 100000 OR abs(f.delivery_cost) >= 100000
           OR abs(f.product_cost) >= 1000000
           OR f.discount_pctg NOT BETWEEN -32768 AND 32767
           OR f.order_line_number > 32767 AS quarantined
    FROM fact_candidates f
),
fact_online_sales AS (
    SELECT order_key, order_line_number::SMALLINT AS order_line_number,
           customer_key::BIGINT AS customer_key, product_key::INTEGER AS product_key,
           sales_territory_key::SMALLINT AS sales_territory_key,
           channel_key::SMALLINT AS channel_key,
           payment_method_key::SMALLINT AS payment_method_key,
           delivery_method_key::SMALLINT AS delivery_method_key,
           order_date_key, ship_date_key, quantity::SMALLINT AS quantity,
           catalog_price::DECIMAL(7, 2) AS catalog_price,
           discount_amount::DECIMAL(7, 2) AS discount_amount,
           discount_pctg::SMALLINT AS discount_pctg,
           transaction_price::DECIMAL(7, 2) AS transaction_price,
           delivery_cost::DECIMAL(7, 2) AS delivery_cost,
           product_cost::DECIMAL(8, 2) AS product_cost
    FROM fact_checked WHERE NOT quarantined
)
