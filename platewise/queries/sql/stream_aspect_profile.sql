WITH arrived AS (SELECT DISTINCT * FROM reviews WHERE stars IS NOT NULL)
FROM (WITH reviews AS (FROM arrived) FROM $profile_means)
