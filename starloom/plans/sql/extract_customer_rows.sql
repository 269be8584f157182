SELECT customer_id, first_name, last_name, city, state_province_code, country_region_code
FROM customer_address
