SELECT business_id, name, address, city, state, categories,
       (SELECT count(DISTINCT review_id) FROM reviews WHERE business_id = r.business_id)
           AS review_count,
       ave_stars, food, environment, service, price, coalesce(cloud, '') AS cloud
FROM $restaurants r
LEFT JOIN $aspect_profile USING (business_id)
LEFT JOIN (
    SELECT business_id, string_agg(word || ':' || occurrences, ',' ORDER BY rank) AS cloud
    FROM $top_words
    GROUP BY business_id
) USING (business_id)
