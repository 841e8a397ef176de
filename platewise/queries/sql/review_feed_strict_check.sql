SELECT file_name, count(*) AS line_count,
       count(*) FILTER (doc IS NULL) AS malformed_lines,
       count(doc) FILTER (NOT complete) AS incomplete_lines,
       min(line_id) FILTER (NOT complete) AS first_bad_line_id,
       bool_and(complete) AS accepted
FROM (
    SELECT *, coalesce(json_type(doc -> 'user_id') = 'VARCHAR'
                       AND json_type(doc -> 'business_id') = 'VARCHAR'
                       AND json_type(doc -> 'stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                       false) AS complete
    FROM $review_feed_objects
)
GROUP BY file_name
