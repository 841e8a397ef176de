SELECT business_id, aspect, city, state, score,
       rank() OVER (PARTITION BY city, state, aspect ORDER BY round(score, 9) DESC)::INTEGER
           AS rank,
       count(*) OVER (PARTITION BY city, state, aspect) AS peer_count,
       avg(score) OVER (PARTITION BY city, state, aspect) AS peer_mean
FROM $aspect_histogram
JOIN businesses USING (business_id)
WHERE city IS NOT NULL AND state IS NOT NULL AND score IS NOT NULL
