SELECT business_id, cool, date, funny, review_id, r.stars, text, useful, user_id, city AS bus_city
FROM reviews r
JOIN $restaurants USING (business_id)
