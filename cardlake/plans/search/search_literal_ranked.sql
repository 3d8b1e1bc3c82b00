SELECT term,
       (row_number() OVER (
           PARTITION BY term ORDER BY lower(name) = term DESC, starts_with(lower(name), term) DESC, row_count DESC, name
       ))::INT AS hit_no,
       name,
       CASE WHEN lower(name) = term THEN 'exact' WHEN starts_with(lower(name), term) THEN 'prefix' ELSE 'inside' END AS match_kind,
       row_count
FROM lower_terms JOIN served_names ON contains(lower(name), term)
QUALIFY hit_no <= 102
