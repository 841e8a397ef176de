SELECT business_id, aspect, adjective_lemma,
       row_number() OVER (
           PARTITION BY business_id, aspect ORDER BY count(*) DESC, adjective_lemma
       )::INTEGER AS rank,
       count(*) AS pair_count, count(DISTINCT review_id) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY business_id, aspect) AS share
FROM $aspect_pairs
WHERE adjective_pos IS NOT NULL AND business_id IS NOT NULL
GROUP BY business_id, aspect, adjective_lemma
QUALIFY rank <= 5
