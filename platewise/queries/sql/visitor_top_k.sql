SELECT * EXCLUDE (ave_stars)
FROM $page_rows
WHERE city = 'Marrowgate' AND state = 'QA'
  AND businessId IN (SELECT business_id FROM $keyword_index
                     WHERE word IN ('sushi', 'ramen', 'udon'))
ORDER BY stars DESC NULLS LAST, businessId
LIMIT 8
