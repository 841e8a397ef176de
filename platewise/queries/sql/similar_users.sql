WITH visits AS (
    SELECT user_id, business_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM $rating_matrix
    QUALIFY size >= 3
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_businesses,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM visits a
JOIN visits b ON a.business_id = b.business_id AND a.user_id < b.user_id
GROUP BY 1, 2
HAVING shared_businesses >= 3 AND jaccard >= 0.5
