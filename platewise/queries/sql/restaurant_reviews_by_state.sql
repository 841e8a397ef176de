SELECT coalesce(nullif(state, ''), 'unknown') AS state,
       CASE WHEN day IS NULL THEN 'unknown' ELSE left(date, 4) END AS year,
       count(*) AS row_count,
       count(DISTINCT review_id) AS review_count,
       count(DISTINCT business_id) AS restaurant_count
FROM $dated_reviews
JOIN $restaurants USING (business_id)
GROUP BY 1, 2
