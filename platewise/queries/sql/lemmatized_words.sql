-- The tokens that have a lemma, with their role and whether a negation comes just before.
SELECT review_id, business_id, word_no, negated, r.*
FROM (
    SELECT *, coalesce(bool_or(word IN ('no', 'not', 'never', 't')) OVER two_before, false)
              AS negated
    FROM $review_words
    WINDOW two_before AS (PARTITION BY review_id ORDER BY word_no
                          ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
)
JOIN $token_lemmas ON token = word
JOIN $lemma_roles r USING (lemma)
