WITH places AS $restaurants
SELECT item, neighbor,
       row_number() OVER (PARTITION BY item ORDER BY cooccurrence DESC, neighbor DESC)::INTEGER
           AS rank,
       cooccurrence, weight
FROM $item_weights
JOIN places a ON a.business_id = item
JOIN places b ON b.business_id = neighbor
WHERE item <> neighbor AND a.city = b.city AND a.state = b.state
QUALIFY rank <= 10
