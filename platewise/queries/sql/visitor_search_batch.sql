SELECT search_id,
       row_number() OVER (PARTITION BY search_id
                          ORDER BY stars DESC NULLS LAST, business_id)::INTEGER
           AS rank,
       business_id, name, stars, food, environment, service, price
FROM $search_hits
JOIN businesses USING (business_id)
JOIN $aspect_profile USING (business_id)
QUALIFY rank <= k
