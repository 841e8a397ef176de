SELECT word, business_id, count(*) AS occurrences, count(DISTINCT review_id) AS review_count
FROM (
    SELECT review_id, business_id, unnest(string_split_regex(lower(text), '[ \t-\r]')) AS word
    FROM (SELECT DISTINCT * FROM reviews)
)
WHERE business_id IS NOT NULL AND word <> ''
GROUP BY word, business_id
