WITH menus AS (
    SELECT business_id, city, state, mention_lemma, count(*) OVER (PARTITION BY business_id) AS size
    FROM $aspect_pairs
    JOIN $restaurants USING (business_id)
    WHERE aspect = 'food'
    GROUP BY business_id, city, state, mention_lemma
), pairs AS (
    SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS shared_dishes,
           count(*) / (max(a.size + b.size) - count(*)) AS jaccard
    FROM menus a
    JOIN menus b USING (city, state, mention_lemma)
    WHERE a.business_id <> b.business_id
    GROUP BY 1, 2
)
SELECT business_id, neighbor_id,
       row_number() OVER (PARTITION BY business_id ORDER BY jaccard DESC, neighbor_id)::INTEGER
           AS rank,
       shared_dishes, jaccard
FROM pairs
QUALIFY rank <= 5
