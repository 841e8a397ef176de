SELECT business_id, word, sum(copies)::BIGINT AS occurrences,
       row_number() OVER (PARTITION BY business_id ORDER BY sum(copies) DESC, word)::INTEGER AS rank
FROM $review_words
SEMI JOIN $restaurants r USING (business_id)
WHERE NOT is_stop_word
GROUP BY business_id, word
QUALIFY rank <= 20
