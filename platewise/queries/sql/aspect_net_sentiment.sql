SELECT business_id, aspect, count(*) AS pair_count, count(*) FILTER (value > 0) AS praise_count,
       count(*) FILTER (value < 0) AS complaint_count, avg(value) AS net_score
FROM (
    SELECT *, CASE WHEN negated THEN neg_score - pos_score ELSE pos_score - neg_score END AS value
    FROM $paired_mentions
)
WHERE adjective_pos IS NOT NULL AND business_id IS NOT NULL
GROUP BY business_id, aspect
