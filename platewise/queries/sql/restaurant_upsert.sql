WITH dump AS (
    SELECT business_id, name, address, city, state, postal_code, stars, categories FROM businesses
), newest AS (
    SELECT p.* EXCLUDE (line_id, status)
    FROM $business_feed_parse p
    JOIN business_feed USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT n.*, CASE WHEN d.business_id IS NULL THEN 'inserted'
                 WHEN contains(n.categories, 'Restaurant') IS NOT TRUE THEN 'deleted'
                 WHEN n IS DISTINCT FROM d THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM (FROM newest UNION ALL FROM dump ANTI JOIN newest USING (business_id)) n
LEFT JOIN dump d ON n.business_id = d.business_id AND contains(d.categories, 'Restaurant')
WHERE d.business_id IS NOT NULL OR contains(n.categories, 'Restaurant')
