SELECT business_id, count(*) AS review_count, avg(stars) AS mean_stars,
       max(received_at) AS last_received_at
FROM (
    FROM $review_feed_parse
    JOIN review_feed USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, line_id DESC) = 1
)
GROUP BY business_id
