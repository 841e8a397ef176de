SELECT business_id, date_trunc('week', day)::DATE AS week_start, count(*) AS review_count,
       count(*) FILTER (stars = 1) AS one_star_count, count(*) FILTER (stars = 5) AS five_star_count
FROM (SELECT DISTINCT * FROM $dated_reviews)
WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5 AND day IS NOT NULL
GROUP BY 1, 2
HAVING review_count >= 5 AND 5 * greatest(one_star_count, five_star_count) >= 4 * review_count
