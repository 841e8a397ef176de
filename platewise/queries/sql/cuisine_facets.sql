SELECT level,
       CASE WHEN level = 'all' THEN '*' ELSE state END AS state,
       CASE WHEN level = 'city' THEN city ELSE '*' END AS city,
       label, count(*) AS restaurant_count, avg(stars) AS mean_stars
FROM (SELECT *, unnest(['city', 'state', 'all']) AS level FROM $restaurants) r
JOIN $category_labels USING (business_id)
WHERE r.city IS NOT NULL AND r.state IS NOT NULL
GROUP BY 1, 2, 3, 4
