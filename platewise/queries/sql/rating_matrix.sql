SELECT user_id, business_id, count(*) AS n, sum(stars)::BIGINT AS star_sum
FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
GROUP BY user_id, business_id
