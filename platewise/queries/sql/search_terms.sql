SELECT DISTINCT search_id, city, state, k,
       unnest(regexp_extract_all(lower(keywords), '[a-z]+')) AS word
FROM visitor_searches
