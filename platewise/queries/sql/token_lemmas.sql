WITH vocabulary AS (
    SELECT word AS token, count(*) AS occurrences
    FROM $review_words
    WHERE NOT is_stop_word
    GROUP BY 1
), exceptions AS (
    SELECT token, replacement AS lemma, pos, rule_id
    FROM vocabulary
    JOIN lex_forms ON kind = 'exception' AND form = token
), endings AS (
    SELECT token, left(token, length(token) - length(form)) || replacement AS lemma, pos, rule_id
    FROM vocabulary
    JOIN lex_forms ON kind = 'suffix' AND ends_with(token, form)
), tries AS (
    SELECT token, token AS lemma, unnest(['n', 'v', 'a', 'r']) AS pos, NULL AS rule_id
    FROM vocabulary
    UNION ALL FROM exceptions
    UNION ALL FROM endings ANTI JOIN exceptions USING (token, pos)
), winners AS (
    FROM tries
    SEMI JOIN lex_senses USING (lemma, pos)
    QUALIFY row_number() OVER (PARTITION BY token
                               ORDER BY strpos('nvar', pos), rule_id NULLS FIRST) = 1
)
SELECT token, lemma, pos, occurrences
FROM vocabulary
LEFT JOIN winners USING (token)
