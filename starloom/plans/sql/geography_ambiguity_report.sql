SELECT lower(city_name) AS city_key_text, lower(country_code) AS country_code,
       count(*) AS members, max(geography_key) AS chosen_key,
       coalesce(string_agg(CASE WHEN geography_key <> (SELECT max(g2.geography_key)
                                    FROM dim_geography g2
                                    WHERE lower(g2.city_name) = lower(g.city_name)
                                      AND lower(g2.country_code) = lower(g.country_code))
                           THEN geography_key::VARCHAR END, ',' ORDER BY geography_key), '')
           AS other_keys
FROM dim_geography g GROUP BY 1, 2 HAVING count(*) >= 2
