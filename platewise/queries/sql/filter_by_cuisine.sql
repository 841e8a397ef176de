SELECT request_id, user_id,
       row_number() OVER (PARTITION BY request_id ORDER BY id)::INTEGER AS rank,
       businessId AS business_id, businessName AS name, categories
FROM (SELECT DISTINCT * FROM page_requests)
JOIN $recommendation_report ON userId = user_id
LEFT JOIN (SELECT business_id AS labelled, list(label) AS labels FROM $category_labels GROUP BY 1)
       ON labelled = businessId
WHERE coalesce(len(cuisines), 0) = 0 OR list_has_any(cuisines, labels)
