WITH interests AS (
    SELECT user_id AS userId,
           [avg((aspect = 'food')::INTEGER), avg((aspect = 'environment')::INTEGER),
            avg((aspect = 'service')::INTEGER), avg((aspect = 'price')::INTEGER)] AS shares
    FROM $aspect_pairs
    JOIN (SELECT DISTINCT review_id, user_id FROM reviews) USING (review_id)
    GROUP BY user_id
), fitted AS (
    SELECT userId AS user_id, businessId AS business_id,
           coalesce(shares, [0.25, 0.25, 0.25, 0.25]) AS w,
           w[1] * score1 + w[2] * score2 + w[3] * score3 + w[4] * score4 AS fit
    FROM $recommendation_report
    LEFT JOIN interests USING (userId)
)
SELECT user_id, business_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(fit, 9) DESC NULLS LAST, business_id
       )::INTEGER AS rank,
       fit,
       ['food', 'environment', 'service', 'price'][list_position(w, list_max(w))] AS main_aspect
FROM fitted
