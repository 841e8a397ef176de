-- The columns that the page shows of every business with a profile.
SELECT address, business_id AS businessId, name AS businessName, categories, city,
       'food' AS feature1, 'environment' AS feature2, 'service' AS feature3, 'price' AS feature4,
       postal_code AS postalCode, stars, state, ave_stars,
       food AS score1, environment AS score2, service AS score3, price AS score4
FROM businesses
JOIN $aspect_profile USING (business_id)
