-- Each user's cities, numbered from home onwards.
SELECT user_id, city, state, sum(n)::BIGINT AS n,
       row_number() OVER (PARTITION BY user_id ORDER BY sum(n) DESC, city || state, city) AS choice
FROM $rating_matrix
JOIN businesses USING (business_id)
WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY user_id, city, state
