-- The local businesses with a review that holds one of a search's keywords.
SELECT DISTINCT search_id, k, business_id
FROM (SELECT *, unnest(string_split(keywords, '-')) AS word FROM visitor_searches)
JOIN (FROM businesses JOIN $keyword_index USING (business_id)) USING (city, state, word)
