WITH merged AS $review_upsert
SELECT user_id, business_id,
       CASE WHEN o.score IS NULL THEN 'added' WHEN n.score IS NULL THEN 'dropped' ELSE 'kept' END
           AS action,
       o.score AS old_score, n.score AS new_score
FROM $home_recommendations o
FULL JOIN (WITH reviews AS (FROM merged) FROM $home_recommendations) n USING (user_id, business_id)
