WITH visits AS (
    SELECT user_id, business_id, count(*) OVER (PARTITION BY business_id) AS size
    FROM $rating_matrix
)
SELECT a.business_id AS item_a, b.business_id AS item_b, count(*) AS shared,
       max(a.size + b.size) - count(*) AS united, max(least(a.size, b.size)) AS smaller_size
FROM visits a
JOIN visits b USING (user_id)
GROUP BY 1, 2
