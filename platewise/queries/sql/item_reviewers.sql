SELECT business_id, ((place - 1) // 500 + 1)::INTEGER AS page_no, count(*) AS reviewer_count,
       string_agg(user_id || ':' || n || ':' || star_sum, ',' ORDER BY user_id) AS ratings
FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) AS place
    FROM $rating_matrix
)
GROUP BY 1, 2
