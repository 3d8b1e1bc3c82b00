WITH found AS (
    SELECT term, sum(row_count) AS match_rows
    FROM terms JOIN served_names ON lower(name) LIKE pattern ESCAPE '\' GROUP BY term
),
answered AS (
    SELECT request_id, CASE WHEN term IS NULL THEN 'list' WHEN term = '' THEN 'rejected' ELSE 'search' END AS kind,
           CASE WHEN term IS NULL THEN (SELECT count(*) FROM served_cards) ELSE coalesce(match_rows, 0) END AS matches
    FROM requests LEFT JOIN found USING (term)
)
SELECT request_id, kind, least(matches, 102)::INT AS shown_rows, matches > 102 AS is_cut FROM answered
