WITH days AS (
    SELECT fetch_date, lag(fetch_date) OVER (ORDER BY fetch_date) AS previous_date
    FROM (SELECT DISTINCT fetched_at::DATE AS fetch_date FROM response_cards)
),
kinds AS (
    SELECT DISTINCT fetched_at::DATE AS fetch_date, key AS field,
           CASE type WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                     WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
    FROM response_cards, json_each(card)
    WHERE type <> 'NULL'
),
types AS (SELECT fetch_date, field, string_agg(kind, ',' ORDER BY kind) AS types FROM kinds GROUP BY ALL)
SELECT d.fetch_date, f.field,
       CASE WHEN o.types IS NULL THEN 'added' WHEN n.types IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       o.types AS old_types, n.types AS new_types
FROM days d
JOIN (SELECT DISTINCT field FROM types) f ON d.previous_date IS NOT NULL
LEFT JOIN types o ON o.fetch_date = d.previous_date AND o.field = f.field
LEFT JOIN types n ON n.fetch_date = d.fetch_date AND n.field = f.field
WHERE o.types IS DISTINCT FROM n.types
