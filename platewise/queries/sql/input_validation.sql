WITH review_rules AS (
    SELECT 'reviews' AS table_name, count(*) AS total_rows,
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (b.business_id IS NULL) AS unknown_business,
           count(*) FILTER (r.stars IS NULL OR r.stars NOT BETWEEN 1 AND 5) AS bad_stars,
           count(*) FILTER (day IS NULL) AS bad_date,
           count(*) FILTER (text IS NULL) AS null_text,
           count(*) - count(*) FILTER (useful >= 0 AND funny >= 0 AND cool >= 0) AS bad_votes,
           count(*) - count(DISTINCT review_id) AS repeated_row
    FROM $dated_reviews r
    LEFT JOIN businesses b ON r.business_id = b.business_id
), business_rules AS (
    SELECT 'businesses' AS table_name, count(*) AS total_rows,
           count(*) - count(*) FILTER (city <> '' AND state <> '') AS no_location,
           count(*) - count(*) FILTER (categories <> '') AS no_categories,
           count(*) FILTER (r.business_id IS NULL) AS no_reviews
    FROM businesses b
    LEFT JOIN (SELECT DISTINCT business_id FROM reviews) r ON r.business_id = b.business_id
)
SELECT table_name, rule, failed_rows, total_rows
FROM review_rules UNPIVOT (failed_rows FOR rule IN (
    null_user, unknown_business, bad_stars, bad_date, null_text, bad_votes, repeated_row
))
UNION ALL
SELECT table_name, rule, failed_rows, total_rows
FROM business_rules UNPIVOT (failed_rows FOR rule IN (no_location, no_categories, no_reviews))
