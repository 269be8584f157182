WITH places AS (
  SELECT DISTINCT a.city, a.state_province_id, s.country_region_code AS country,
         bool_or(greatest(a.modified_date, s.modified_date, c.modified_date)
                 <= TIMESTAMP '2023-01-01') OVER (PARTITION BY a.city, a.state_province_id) AS known
  FROM address a JOIN state_province s USING (state_province_id)
  JOIN country_region c ON c.country_region_code = s.country_region_code
), types AS (
  SELECT card_type, bool_or(modified_date <= TIMESTAMP '2023-01-01') AS known
  FROM credit_card GROUP BY card_type
)
SELECT 'dim_geography' AS table_name,
       row_number() OVER (ORDER BY known DESC, country, city, state_province_id) AS member_key,
       city AS member_name, state_province_id, NOT known AS is_new
FROM places
UNION ALL
SELECT 'dim_payment_method', row_number() OVER (ORDER BY known DESC, card_type NULLS FIRST),
       card_type, NULL, NOT known
FROM types
UNION ALL
SELECT 'dim_payment_method', 0, 'None', NULL, false
