SELECT time_bucket(INTERVAL 6 HOURS, searched_at) - to_hours(back) AS window_start, state,
       trim(piece, ' ') AS keyword, count(DISTINCT search_id) AS search_count
FROM (
    SELECT *, unnest([0, 6, 12, 18]) AS back
    FROM (SELECT *, unnest(string_split(lower(keywords), '-')) AS piece FROM visitor_searches)
)
WHERE state IS NOT NULL AND keyword <> ''
GROUP BY 1, 2, 3
