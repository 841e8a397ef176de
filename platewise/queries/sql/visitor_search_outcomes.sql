WITH counted AS (
    SELECT s.*, count(b.business_id) AS local_count, count(h.business_id) AS hit_count,
           count(p.business_id) AS match_count
    FROM (SELECT DISTINCT * FROM visitor_searches) s
    LEFT JOIN businesses b ON b.city = s.city AND b.state = s.state
    LEFT JOIN $search_hits h ON h.search_id = s.search_id AND h.business_id = b.business_id
    LEFT JOIN $aspect_profile p ON p.business_id = h.business_id
    GROUP BY ALL
)
SELECT search_id,
       CASE WHEN city IS NULL OR state IS NULL OR keywords IS NULL OR k IS NULL OR k < 1
              OR replace(keywords, '-', '') = '' THEN 'invalid'
            WHEN local_count = 0 THEN 'unknown_place'
            WHEN hit_count = 0 THEN 'no_hit'
            WHEN match_count = 0 THEN 'no_profile'
            ELSE 'answered' END AS outcome,
       local_count, hit_count, match_count
FROM counted
