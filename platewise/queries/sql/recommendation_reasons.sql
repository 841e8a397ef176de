SELECT r.user_id, r.business_id, neighbor AS source_id,
       row_number() OVER (
           PARTITION BY r.user_id, r.business_id
           ORDER BY star_sum * cooccurrence DESC, neighbor DESC
       )::INTEGER AS rank,
       star_sum * weight AS contribution
FROM (SELECT user_id, business_id FROM $home_recommendations) r
JOIN $rating_matrix m ON m.user_id = r.user_id
JOIN $item_weights ON item = r.business_id AND neighbor = m.business_id
QUALIFY rank <= 3
