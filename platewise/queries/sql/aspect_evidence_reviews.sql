SELECT business_id, aspect, review_id,
       row_number() OVER (
           PARTITION BY business_id, aspect
           ORDER BY useful DESC NULLS LAST, count(*) DESC, review_id
       )::INTEGER AS rank,
       useful, count(*) AS pair_count, avg(pos_score) AS positivity
FROM $aspect_pairs
JOIN (SELECT DISTINCT review_id, useful FROM reviews) USING (review_id)
WHERE adjective_pos IS NOT NULL AND business_id IS NOT NULL
GROUP BY business_id, aspect, review_id, useful
QUALIFY rank <= 3
