-- Every letter word of every distinct review, in order.
SELECT *, word IN (SELECT word FROM stop_words) AS is_stop_word
FROM (
    SELECT review_id, business_id, copies, unnest(words) AS word,
           generate_subscripts(words, 1) AS word_no
    FROM (
        SELECT review_id, business_id, count(*) AS copies,
               regexp_extract_all(lower(text), '[a-z]+') AS words
        FROM reviews
        GROUP BY review_id, business_id, text
    )
)
