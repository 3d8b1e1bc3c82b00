WITH RECURSIVE nodes AS (
    SELECT run_id, url, NULL::VARCHAR AS path, document AS node FROM responses WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT run_id, url,
           CASE WHEN json_type(node) = 'ARRAY' THEN nodes.path || '[]' ELSE concat_ws('.', nodes.path, child.key) END,
           child.value
    FROM nodes, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
),
typed AS (
    SELECT run_id, url, path,
           CASE json_type(node) WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long'
                WHEN 'DOUBLE' THEN 'double' END AS type
    FROM nodes WHERE path IS NOT NULL
)
SELECT path,
       CASE WHEN count(DISTINCT type) = 1 THEN min(type)
            WHEN bool_and(type IN ('long', 'double')) THEN 'double' ELSE 'string' END AS data_type,
       count(type) AS value_count,
       count(DISTINCT (run_id, url)) FILTER (type IS NOT NULL) AS page_count
FROM typed GROUP BY path
