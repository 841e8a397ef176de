WITH supply AS (
    SELECT city, state, word AS keyword, count(*) AS matches
    FROM $keyword_index
    JOIN businesses USING (business_id)
    GROUP BY ALL
), unmet AS (
    SELECT city, state, keyword, count(DISTINCT search_id) AS search_count
    FROM (SELECT *, unnest(string_split(keywords, '-')) AS keyword FROM visitor_searches)
    SEMI JOIN businesses USING (city, state)
    ANTI JOIN supply USING (city, state, keyword)
    WHERE keyword <> ''
    GROUP BY ALL
)
SELECT u.*, coalesce(matches, 0) AS matches_if_tidied
FROM unmet u
LEFT JOIN supply s
       ON s.city = u.city AND s.state = u.state AND s.keyword = lower(trim(u.keyword, ' '))
