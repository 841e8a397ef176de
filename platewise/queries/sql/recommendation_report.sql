SELECT row_number() OVER (ORDER BY user_id, ave_stars DESC NULLS LAST, businessId) AS id,
       address, businessId, businessName, categories, city, feature1, feature2, feature3, feature4,
       postalCode, ave_stars AS stars, state, user_id AS userId, score1, score2, score3, score4
FROM $recommend_top_k
JOIN $page_rows ON businessId = recommendation_business_id
