SELECT review_id, count(*)::INTEGER AS lemma_count,
       (count(*) FILTER (role = 'mention'))::INTEGER AS mention_count,
       (count(*) FILTER (role = 'adjective'))::INTEGER AS adjective_count,
       coalesce(string_agg(coalesce(aspect, lemma), ' ' ORDER BY word_no)
                FILTER (role <> 'other'), '')
           AS sequence
FROM $lemmatized_words
GROUP BY review_id
