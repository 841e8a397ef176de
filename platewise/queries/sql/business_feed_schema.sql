WITH RECURSIVE fields(line_id, path, value) AS (
    SELECT line_id, NULL::VARCHAR, doc::JSON FROM $business_feed_objects
    UNION ALL
    SELECT line_id, concat_ws('.', path, key), value -> key
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM fields WHERE json_type(value) = 'OBJECT')
), kinds AS (
    SELECT path,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
           count(DISTINCT line_id) AS line_count, min(line_id) AS first_line_id
    FROM fields
    WHERE path IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY path) > 1 AS mixed
FROM kinds
