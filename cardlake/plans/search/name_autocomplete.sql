SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY row_count DESC, name))::INT AS hit_no, name, row_count
FROM (SELECT *, left(lower(name), unnest(generate_series(1, least(length(lower(name)), 8)))) AS prefix FROM served_names)
QUALIFY hit_no <= 10
