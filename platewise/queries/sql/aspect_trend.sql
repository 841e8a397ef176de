SELECT *, lag(year) OVER years AS previous_year, lag(ave_stars) OVER years AS previous_stars
FROM (
    SELECT business_id, year(day)::INTEGER AS year, count(*) AS review_count,
           avg(stars) AS ave_stars, avg(food) AS food, avg(environment) AS environment,
           avg(service) AS service, avg(price) AS price
    FROM $review_aspect_scores
    JOIN (SELECT DISTINCT review_id, day FROM $dated_reviews) USING (review_id)
    WHERE business_id IS NOT NULL AND stars IS NOT NULL AND day IS NOT NULL
    GROUP BY 1, 2
)
WINDOW years AS (PARTITION BY business_id ORDER BY year)
