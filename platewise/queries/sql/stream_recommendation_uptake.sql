SELECT request_id, line_id, user_id, review_id, business_id, stars, rank IS NOT NULL AS recommended
FROM (SELECT DISTINCT * FROM page_requests)
JOIN $review_feed_parse USING (user_id)
JOIN review_feed USING (line_id)
LEFT JOIN $home_recommendations USING (user_id, business_id)
WHERE received_at > requested_at AND received_at <= requested_at + INTERVAL 168 HOURS
