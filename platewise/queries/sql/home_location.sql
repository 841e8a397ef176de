SELECT user_id, city, state, n AS home_rows,
       (sum(n) OVER (PARTITION BY user_id))::BIGINT AS located_rows,
       count(*) OVER (PARTITION BY user_id) AS location_count
FROM $user_locations
QUALIFY choice = 1
