SELECT review_id, count(word)::INTEGER AS word_count,
       (count(word) FILTER (NOT is_stop_word))::INTEGER AS token_count,
       coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT is_stop_word), '') AS tokens
FROM (SELECT DISTINCT review_id FROM reviews WHERE text IS NOT NULL)
LEFT JOIN $review_words USING (review_id)
GROUP BY review_id
