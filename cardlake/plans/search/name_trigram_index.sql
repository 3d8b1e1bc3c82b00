SELECT trigram, name, min(start)::INT AS first_position, count(*) OVER (PARTITION BY trigram) AS name_count
FROM (
    SELECT name, start, substring(lower(name), start, 3) AS trigram
    FROM (SELECT name, unnest(generate_series(1, length(lower(name)) - 2)) AS start FROM served_names)
)
GROUP BY trigram, name
