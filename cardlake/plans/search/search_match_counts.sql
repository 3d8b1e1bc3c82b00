SELECT term, request_count, coalesce(sum(row_count), 0)::BIGINT AS match_rows, count(name) AS match_names,
       CASE WHEN match_rows = 0 THEN 'none' WHEN match_rows <= 102 THEN 'complete' ELSE 'cut' END AS outcome
FROM terms LEFT JOIN served_names ON lower(name) LIKE pattern ESCAPE '\'
GROUP BY term, request_count
