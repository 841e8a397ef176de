SELECT business_id, city, state, word, count(*) AS occurrences
FROM $review_words
JOIN $restaurants USING (business_id)
WHERE NOT is_stop_word
GROUP BY ALL
