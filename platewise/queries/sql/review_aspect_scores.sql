SELECT review_id, r.business_id, stars,
       stars * coalesce(avg(pos_score) FILTER (aspect = 'food'), 0) AS food,
       stars * coalesce(avg(pos_score) FILTER (aspect = 'environment'), 0) AS environment,
       stars * coalesce(avg(pos_score) FILTER (aspect = 'service'), 0) AS service,
       stars * coalesce(avg(pos_score) FILTER (aspect = 'price'), 0) AS price
FROM (SELECT DISTINCT review_id, business_id, stars FROM reviews) r
SEMI JOIN $lemmatized_words w USING (review_id)
LEFT JOIN $aspect_pairs USING (review_id)
GROUP BY review_id, r.business_id, stars
