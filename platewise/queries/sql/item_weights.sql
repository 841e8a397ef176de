WITH matrix AS $rating_matrix, counts AS (
    SELECT a.business_id AS item, b.business_id AS neighbor, sum(a.n * b.n)::BIGINT AS cooccurrence
    FROM matrix a
    JOIN matrix b USING (user_id)
    GROUP BY 1, 2
)
SELECT *, (sum(cooccurrence) OVER (PARTITION BY item))::BIGINT AS row_total,
       cooccurrence / row_total AS weight
FROM counts
