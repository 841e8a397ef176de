WITH baskets AS (
    SELECT user_id, business_id FROM $rating_matrix SEMI JOIN $restaurants r USING (business_id)
), pairs AS (
    SELECT user_id, a.business_id AS item_a, b.business_id AS item_b,
           count(*) OVER (PARTITION BY a.business_id, b.business_id) AS pair_support
    FROM baskets a
    JOIN baskets b USING (user_id)
    WHERE a.business_id < b.business_id
    QUALIFY pair_support >= 5
), thirds AS (
    SELECT user_id, business_id AS consequent,
           count(*) OVER (PARTITION BY business_id) / count(DISTINCT user_id) OVER () AS share
    FROM baskets
)
SELECT item_a, item_b, consequent, count(*) AS support,
       count(*) / max(pair_support) AS confidence, confidence / max(share) AS lift
FROM pairs
JOIN thirds USING (user_id)
WHERE consequent NOT IN (item_a, item_b)
GROUP BY item_a, item_b, consequent
HAVING support >= 5 AND confidence >= 0.5
