WITH keyword_lemmas AS (
    WITH reviews AS (
        SELECT search_id AS review_id, NULL AS business_id, keywords AS text FROM visitor_searches
    )
    SELECT token AS word, lemma AS concept FROM $token_lemmas
), kinds AS (
    SELECT lemma, lemma AS concept FROM lex_senses
    UNION
    SELECT lemma, ancestor_lemma FROM $first_senses JOIN $hypernym_chain USING (synset_id)
), evidence AS (
    SELECT DISTINCT review_id, business_id, city, state, concept
    FROM $lemmatized_words
    JOIN kinds USING (lemma)
    JOIN $restaurants USING (business_id)
)
SELECT search_id, business_id,
       row_number() OVER (
           PARTITION BY search_id ORDER BY count(DISTINCT review_id) DESC, business_id
       )::INTEGER AS rank,
       count(DISTINCT review_id) AS matching_reviews
FROM $search_terms
JOIN keyword_lemmas USING (word)
JOIN evidence USING (city, state, concept)
GROUP BY search_id, k, business_id
QUALIFY rank <= k
