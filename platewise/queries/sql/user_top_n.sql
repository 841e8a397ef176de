SELECT userId AS user_id, row_number() OVER (PARTITION BY userId ORDER BY id)::INTEGER AS rank,
       businessId AS business_id, businessName AS name, address, stars
FROM $recommendation_report
WHERE userId IN (SELECT user_id FROM page_requests)
QUALIFY rank <= 8
