WITH RECURSIVE parents AS (
    SELECT synset_id AS child_id, arg_max(parent_id, ord) AS parent_id FROM lex_hypernyms GROUP BY 1
), walk(synset_id, depth, ancestor_id, seen) AS (
    SELECT synset_id, 0, synset_id, [synset_id] FROM lex_synsets
    UNION ALL
    SELECT synset_id, depth + 1, parent_id, list_append(seen, parent_id)
    FROM walk
    JOIN parents ON child_id = ancestor_id
    WHERE NOT list_contains(seen, parent_id)
)
SELECT w.synset_id, depth, ancestor_id, head_lemma AS ancestor_lemma
FROM walk w
LEFT JOIN lex_synsets s ON s.synset_id = ancestor_id
WHERE depth > 0
