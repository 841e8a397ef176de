SELECT user_id, business_id AS recommendation_business_id, score AS predicted_stars
FROM $home_recommendations
