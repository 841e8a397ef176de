SELECT business_id, ((place - 1) // 200 + 1)::INTEGER AS page_no, count(*)::INTEGER AS text_count,
       string_agg(lower(text), ' ' ORDER BY place) AS document
FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_id) AS place
    FROM reviews
    WHERE business_id IS NOT NULL AND text IS NOT NULL
)
GROUP BY 1, 2
