WITH dumped AS (SELECT DISTINCT * FROM reviews), merged AS $review_upsert
SELECT item, neighbor,
       coalesce(o.cooccurrence, 0) AS old_count, coalesce(n.cooccurrence, 0) AS new_count
FROM (WITH reviews AS (FROM dumped) FROM $item_weights) o
FULL JOIN (WITH reviews AS (FROM merged) FROM $item_weights) n USING (item, neighbor)
WHERE old_count <> new_count
