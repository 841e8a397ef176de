SELECT user_id, city, state, count(*) AS visited_count,
       string_agg(business_id, ',' ORDER BY business_id) AS visited
FROM $home_location
JOIN $rating_matrix USING (user_id)
GROUP BY user_id, city, state
