WITH recent AS (
    FROM $review_feed_parse WHERE status = 'ok'
), known_homes AS $home_location, new_homes AS (
    WITH reviews AS (FROM recent) FROM $home_location
), offers AS (
    SELECT h.user_id, b.business_id, b.stars, r.rank AS place, r.score
    FROM (FROM known_homes UNION ALL FROM new_homes ANTI JOIN known_homes USING (user_id)) h
    JOIN businesses b USING (city, state)
    LEFT JOIN $home_recommendations r ON r.user_id = h.user_id AND r.business_id = b.business_id
)
SELECT user_id, business_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY place NULLS LAST, stars DESC NULLS LAST, business_id
       )::INTEGER AS rank,
       CASE WHEN place IS NULL THEN 'top_rated' ELSE 'history' END AS source, score
FROM offers
ANTI JOIN $rating_matrix m USING (user_id, business_id)
ANTI JOIN recent USING (user_id, business_id)
QUALIFY rank <= 8
