WITH members AS (
    SELECT line_id, key,
           CASE WHEN json_type(doc -> key) = 'VARCHAR' THEN doc ->> key END AS string,
           CASE WHEN json_type(doc -> key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> key)::DOUBLE END AS number,
           CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END AS whole
    FROM (SELECT line_id, doc, unnest(json_keys(doc)) AS key FROM $review_feed_objects)
), fields AS (
    SELECT line_id,
           max(string) FILTER (key = 'review_id') AS review_id,
           max(string) FILTER (key = 'user_id') AS user_id,
           max(string) FILTER (key = 'business_id') AS business_id,
           max(whole) FILTER (key = 'stars') AS stars,
           max(string) FILTER (key = 'date') AS date,
           max(string) FILTER (key = 'text') AS text,
           max(whole) FILTER (key = 'useful') AS useful,
           max(whole) FILTER (key = 'funny') AS funny,
           max(whole) FILTER (key = 'cool') AS cool
    FROM members
    GROUP BY line_id
), verdicts AS (
    SELECT line_id,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN '' IN (coalesce(review_id, ''), coalesce(user_id, ''),
                            coalesce(business_id, ''))
                    THEN 'missing_id'
                WHEN coalesce(stars, 0) NOT BETWEEN 1 AND 5 THEN 'bad_stars'
                ELSE 'ok' END AS status
    FROM $review_feed_objects
    LEFT JOIN fields USING (line_id)
)
SELECT v.*, f.* EXCLUDE (line_id)
FROM verdicts v
LEFT JOIN fields f ON v.line_id = f.line_id AND status = 'ok'
