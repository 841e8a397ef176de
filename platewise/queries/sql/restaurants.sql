SELECT * EXCLUDE (attributes, opening_hours)
FROM businesses
WHERE contains(categories, 'Restaurant')
