SELECT business_id, word,
       row_number() OVER (PARTITION BY business_id ORDER BY round(score, 9) DESC, word)::INTEGER
           AS rank,
       occurrences, restaurant_count, score
FROM (
    SELECT *, count(*) OVER (PARTITION BY word) AS restaurant_count,
           occurrences * ln(count(DISTINCT business_id) OVER () / restaurant_count) AS score
    FROM $restaurant_word_counts
)
WHERE occurrences >= 2
QUALIFY rank <= 10
