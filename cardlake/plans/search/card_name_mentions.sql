WITH containing AS MATERIALIZED (
    SELECT c.name, c.text, m.name AS mentioned_name
    FROM served_cards c JOIN served_names m ON contains(c.text, m.name)
    WHERE c.name <> '' AND m.name <> '' AND c.name <> m.name
)
SELECT name, mentioned_name, count(*) AS row_count
FROM containing
WHERE regexp_matches(text, '(^|[^\pL\p{Nd}])' || regexp_escape(mentioned_name) || '($|[^\pL\p{Nd}])')
GROUP BY name, mentioned_name
