-- The mentions of a review choose in turn: each takes its first option that is not yet taken.
WITH entries AS (
    SELECT *, (row_number() OVER in_order)::INTEGER AS pos,
           count(aspect) OVER in_order AS mentions_so_far
    FROM $lemmatized_words
    WHERE role <> 'other'
    WINDOW in_order AS (PARTITION BY review_id ORDER BY word_no)
), options AS (
    SELECT m.review_id, m.pos,
           list(coalesce(a.pos, 0) ORDER BY abs(a.pos - m.pos), a.pos DESC) AS nearest_first
    FROM entries m
    LEFT JOIN entries a ON a.review_id = m.review_id AND a.role = 'adjective'
                       AND a.mentions_so_far BETWEEN m.mentions_so_far - 1 AND m.mentions_so_far
    WHERE m.role = 'mention'
    GROUP BY m.review_id, m.pos
), choices AS (
    SELECT review_id,
           list_reduce(
               list(nearest_first ORDER BY pos),
               lambda taken, offered: list_append(
                   taken,
                   coalesce(list_filter(offered, lambda p: NOT list_contains(taken, p))[1], 0)
               ),
               []::INTEGER[]
           ) AS chosen
    FROM options
    GROUP BY review_id
)
SELECT m.review_id, m.business_id, m.pos AS mention_pos, m.lemma AS mention_lemma, m.aspect,
       a.pos AS adjective_pos, a.lemma AS adjective_lemma, a.pos_score, a.neg_score, a.negated
FROM entries m
JOIN choices USING (review_id)
LEFT JOIN entries a ON a.review_id = m.review_id AND a.pos = chosen[m.mentions_so_far]
WHERE m.role = 'mention'
