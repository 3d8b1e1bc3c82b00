WITH RECURSIVE nodes AS (
    SELECT run_id, url, 'cards' AS table_name, (card.key::INT + 1)::VARCHAR AS row_path, NULL::VARCHAR AS field,
           card.value AS node
    FROM (SELECT run_id, url, document -> '$.cards' AS cards FROM responses WHERE json_type(document, '$.cards') = 'ARRAY'),
         json_each(cards) card
    WHERE json_type(card.value) = 'OBJECT'
    UNION ALL
    SELECT run_id, url,
           if(json_type(node) = 'ARRAY', table_name || '.' || coalesce(field, 'value'), table_name),
           CASE WHEN json_type(node) = 'ARRAY' THEN row_path || '.' || (child.key::INT + 1) ELSE row_path END,
           CASE WHEN json_type(node) = 'OBJECT' THEN concat_ws('.', field, replace(replace(child.key, '\', '\\'), '.', '\.')) END,
           child.value
    FROM nodes, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT run_id, url, table_name, row_path, coalesce(field, 'value') AS column_name,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind,
       CASE WHEN kind <> 'number' THEN node ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN node::DOUBLE END AS number_value
FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
