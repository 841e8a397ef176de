SELECT r.business_id, count(*) AS review_count, avg(r.stars) AS ave_stars, avg(food) AS food,
       avg(environment) AS environment, avg(service) AS service, avg(price) AS price
FROM reviews r
JOIN $review_aspect_scores USING (review_id)
WHERE r.business_id IS NOT NULL
GROUP BY r.business_id
