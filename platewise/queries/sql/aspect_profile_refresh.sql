WITH merged AS $review_upsert
FROM (WITH reviews AS (FROM merged) FROM $profile_means)
