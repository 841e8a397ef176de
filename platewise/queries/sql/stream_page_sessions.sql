WITH views AS (
    SELECT *,
           requested_at - lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at) AS gap
    FROM (SELECT DISTINCT * FROM page_requests WHERE user_id IS NOT NULL)
), sessions AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY user_id ORDER BY requested_at) AS session
    FROM views
)
SELECT user_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) AS request_count, count(*) FILTER (len(cuisines) > 0) AS filtered_count
FROM sessions
GROUP BY user_id, session
