SELECT city, state, business_count,
       first_value(city) OVER usual_first AS main_city,
       first_value(state) OVER usual_first AS main_state
FROM (
    SELECT city, state, count(*) AS business_count,
           [lower(trim(city, ' ')), lower(trim(state, ' '))] AS place
    FROM businesses
    WHERE city IS NOT NULL AND state IS NOT NULL
    GROUP BY city, state
)
WINDOW usual_first AS (PARTITION BY place ORDER BY business_count DESC, city, state)
QUALIFY count(*) OVER (PARTITION BY place) > 1
