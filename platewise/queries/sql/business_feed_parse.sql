WITH members AS (
    SELECT line_id, key, doc -> key AS value, json_type(value) AS kind,
           CASE WHEN kind = 'VARCHAR' THEN doc ->> key END AS string,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN doc ->> key END AS digits,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS number,
           CASE WHEN kind = 'ARRAY' THEN value::JSON[] END AS entries
    FROM (SELECT line_id, doc, unnest(json_keys(doc)) AS key FROM $business_feed_objects)
), lists AS (
    SELECT *, CASE WHEN len(list_filter(entries,
                                        lambda e: json_type(e) IS DISTINCT FROM 'VARCHAR')) = 0
                   THEN coalesce(array_to_string(value::VARCHAR[], ', '), '') END AS joined
    FROM members
), fields AS (
    SELECT line_id,
           max(string) FILTER (key = 'business_id') AS business_id,
           max(string) FILTER (key = 'name') AS name,
           max(coalesce(string, digits)) FILTER (key = 'address') AS address,
           max(string) FILTER (key = 'city') AS city,
           max(string) FILTER (key = 'state') AS state,
           coalesce(max(string) FILTER (key = 'postal_code'),
                    max(string) FILTER (key = 'postal code')) AS postal_code,
           max(number) FILTER (key = 'stars') AS stars,
           max(coalesce(string, joined)) FILTER (key = 'categories') AS categories
    FROM lists
    GROUP BY line_id
)
SELECT l.line_id,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN business_id IS NULL THEN 'missing_id'
            ELSE 'ok' END AS status,
       f.* EXCLUDE (line_id)
FROM $business_feed_objects l
LEFT JOIN fields f ON l.line_id = f.line_id AND business_id <> ''
