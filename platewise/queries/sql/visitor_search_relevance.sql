WITH uses AS (
    SELECT *, sum(occurrences) OVER (PARTITION BY business_id) AS length,
           count(DISTINCT business_id) OVER (PARTITION BY city, state) AS n,
           sum(occurrences) OVER (PARTITION BY city, state) / n AS mean_length,
           count(*) OVER (PARTITION BY city, state, word) AS d
    FROM $restaurant_word_counts
), scores AS (
    SELECT search_id, k, business_id,
           sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * occurrences
               / (occurrences + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM $search_terms
    JOIN uses USING (city, state, word)
    GROUP BY search_id, k, business_id
)
SELECT search_id, business_id,
       row_number() OVER (PARTITION BY search_id
                          ORDER BY round(score, 9) DESC, business_id)::INTEGER
           AS rank,
       score
FROM scores
QUALIFY rank <= k
