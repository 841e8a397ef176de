WITH ratings AS (
    SELECT user_id, business_id, star_sum / n AS rating,
           sqrt(sum((star_sum / n) ** 2) OVER (PARTITION BY business_id)) AS length
    FROM $rating_matrix
)
SELECT a.business_id AS item_a, b.business_id AS item_b, count(*) AS shared_users,
       sum(a.rating * b.rating) / nullif(max(a.length * b.length), 0) AS cosine
FROM ratings a
JOIN ratings b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2
HAVING shared_users >= 3
