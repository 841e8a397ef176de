SELECT * EXCLUDE (review_count)
FROM $profile_means
