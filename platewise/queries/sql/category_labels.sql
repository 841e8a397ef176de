SELECT DISTINCT business_id, trim(piece, ' ') AS label
FROM (SELECT business_id, unnest(string_split(categories, ',')) AS piece FROM businesses)
WHERE trim(piece, ' ') <> ''
