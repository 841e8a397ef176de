WITH kept_businesses AS (
    FROM businesses WHERE contains(categories, 'Restaurant')
), kept_reviews AS $restaurant_reviews
FROM (
    WITH businesses AS (FROM kept_businesses), reviews AS (FROM kept_reviews)
    FROM $recommendation_report
)
