WITH dump AS (
    SELECT DISTINCT * FROM reviews
), newest AS (
    SELECT p.* EXCLUDE (line_id, status)
    FROM $review_feed_parse p
    JOIN review_feed USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT n.*, CASE WHEN d.review_id IS NULL THEN 'inserted'
                 WHEN n IS DISTINCT FROM d THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM newest n
LEFT JOIN dump d ON n.review_id = d.review_id
UNION ALL
SELECT *, 'unchanged' FROM dump ANTI JOIN newest USING (review_id)
