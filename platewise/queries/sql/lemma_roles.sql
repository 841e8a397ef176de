WITH facts AS (
    SELECT lemma, pos, tag, list(ancestor_lemma) AS above
    FROM $first_senses
    LEFT JOIN lex_tags USING (lemma)
    LEFT JOIN $hypernym_chain USING (synset_id)
    GROUP BY lemma, pos, tag
), adjectives AS (
    SELECT lemma, coalesce(pos_score, 0) AS positive, coalesce(neg_score, 0) AS negative
    FROM lex_senses
    LEFT JOIN lex_synsets USING (synset_id)
    WHERE pos = 'a'
    QUALIFY row_number() OVER (PARTITION BY lemma ORDER BY sense_rank) = 1
), judged AS (
    SELECT *, coalesce(pos = 'n' AND tag = 'NN', false) AS is_noun,
           CASE WHEN NOT is_noun THEN NULL
                WHEN lemma IN ('food', 'drink')
                  OR above && ['food', 'animal', 'fruit', 'alcohol', 'beverage'] THEN 'food'
                WHEN lemma = 'environment'
                  OR above && ['location', 'situation', 'condition', 'area'] THEN 'environment'
                WHEN lemma = 'staff'
                  OR above && ['supervisor', 'work', 'worker', 'consumer'] THEN 'service'
                WHEN lemma = 'price' OR above && ['value'] THEN 'price' END AS aspect,
           CASE WHEN aspect IS NOT NULL THEN 'mention'
                WHEN is_noun OR (pos = 'a' OR tag IN ('JJ', 'JJS')) IS NOT TRUE THEN 'other'
                WHEN positive IS NULL THEN 'filler'
                ELSE 'adjective' END AS role
    FROM facts
    LEFT JOIN adjectives USING (lemma)
)
SELECT lemma, role, aspect,
       CASE WHEN role = 'adjective' THEN positive END AS pos_score,
       CASE WHEN role = 'adjective' THEN negative END AS neg_score
FROM judged
