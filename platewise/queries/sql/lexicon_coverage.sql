SELECT business_id, count(*) AS review_count, count(lemma_count) AS scored_reviews,
       count(*) FILTER (mention_count > 0) AS mentioning_reviews,
       sum(t.token_count)::BIGINT AS token_count,
       coalesce(sum(lemma_count), 0) / nullif(sum(t.token_count), 0) AS known_share
FROM (SELECT DISTINCT review_id, business_id FROM reviews WHERE business_id IS NOT NULL)
JOIN $review_tokens t USING (review_id)
LEFT JOIN $classify_tokens USING (review_id)
GROUP BY business_id
