SELECT business_id, b.business_id IS NOT NULL AS listed,
       count(user_id) AS rating_count, count(DISTINCT user_id) AS reviewer_count,
       avg(r.stars) AS mean_stars,
       count(*) FILTER (r.stars <= 2) AS low_count, count(*) FILTER (r.stars >= 4) AS high_count,
       b.stars AS listed_stars, b.review_count AS listed_review_count
FROM (FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL) r
FULL JOIN businesses b USING (business_id)
GROUP BY ALL
