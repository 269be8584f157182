SELECT c.customer_key,
       CASE WHEN ca.person_id IS NULL THEN 'no person'
            WHEN ca.address_type_id IS NULL THEN 'no address'
            WHEN trim(coalesce(ca.city, ''), {WS}) = '' THEN 'blank city'
            WHEN ca.known_state IS NULL THEN 'unknown state'
            ELSE 'no match' END AS reason
FROM dim_customer c JOIN customer_address ca ON c.customer_key = ca.customer_id
WHERE c.geography_key IS NULL
