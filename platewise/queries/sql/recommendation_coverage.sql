WITH lists AS $home_recommendations, leaders AS (
    SELECT city, state, business_id AS top_business_id, count(*) AS top_users
    FROM lists
    GROUP BY city, state, business_id
    QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY count(*) DESC, business_id) = 1
), places AS (
    SELECT city, state, count(*) AS business_count
    FROM businesses
    WHERE city IS NOT NULL AND state IS NOT NULL
    GROUP BY city, state
)
SELECT city, state, business_count, count(DISTINCT h.user_id) AS resident_count,
       count(DISTINCT l.user_id) AS served_users, count(*) FILTER (rank = 8) AS full_users,
       count(DISTINCT business_id) AS recommended_businesses, top_business_id,
       max(top_users) / count(DISTINCT l.user_id) AS top_share
FROM places
LEFT JOIN leaders USING (city, state)
LEFT JOIN $home_location h USING (city, state)
LEFT JOIN (SELECT user_id, business_id, rank FROM lists) l ON l.user_id = h.user_id
GROUP BY ALL
