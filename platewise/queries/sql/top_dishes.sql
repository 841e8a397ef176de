SELECT business_id, mention_lemma AS dish,
       row_number() OVER (
           PARTITION BY business_id ORDER BY count(DISTINCT review_id) DESC, mention_lemma
       )::INTEGER AS rank,
       count(DISTINCT review_id) AS review_count, count(*) AS mention_count,
       avg(pos_score) AS positivity
FROM $aspect_pairs
SEMI JOIN $restaurants r USING (business_id)
WHERE aspect = 'food' AND mention_lemma NOT IN ('food', 'drink')
GROUP BY business_id, mention_lemma
QUALIFY rank <= 5
