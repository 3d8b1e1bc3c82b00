SELECT name, coalesce(sum(request_count), 0)::BIGINT AS request_count, count(term) AS term_count,
       coalesce(sum(request_count) FILTER (term = lower(name)), 0)::BIGINT AS exact_requests
FROM served_names LEFT JOIN lower_terms ON lower(name) LIKE pattern ESCAPE '\'
GROUP BY name
