WITH RECURSIVE links AS MATERIALIZED (
    FROM $visitor_overlaps WHERE shared >= 2 AND 5 * shared >= united
), reach(business_id, other) AS (
    SELECT business_id, business_id FROM $rating_matrix
    UNION
    SELECT business_id, item_b FROM reach JOIN links ON item_a = other
)
SELECT business_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY business_id
