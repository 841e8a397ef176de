WITH matrix AS $rating_matrix
SELECT p.user_id, p.business_id,
       CASE WHEN p.business_id IN (SELECT business_id FROM matrix)
            THEN sum(star_sum * coalesce(weight, 0)) END AS score,
       coalesce(bool_or(m.business_id = p.business_id), false) AS visited
FROM (SELECT DISTINCT user_id, business_id FROM $review_feed_parse WHERE status = 'ok') p
LEFT JOIN matrix m ON m.user_id = p.user_id
LEFT JOIN $item_weights ON item = p.business_id AND neighbor = m.business_id
GROUP BY p.user_id, p.business_id
