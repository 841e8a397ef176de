WITH arrived AS (FROM $review_feed_parse WHERE status = 'ok')
SELECT DISTINCT *
FROM (WITH reviews AS (FROM arrived) FROM $restaurant_reviews)
