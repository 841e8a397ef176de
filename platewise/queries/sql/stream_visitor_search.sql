SELECT search_id, searched_at, count(business_id)::INTEGER AS result_count,
       coalesce(string_agg(business_id, ',' ORDER BY rank), '') AS business_ids
FROM (SELECT DISTINCT search_id, searched_at FROM visitor_searches)
LEFT JOIN $visitor_search_batch USING (search_id)
GROUP BY search_id, searched_at
