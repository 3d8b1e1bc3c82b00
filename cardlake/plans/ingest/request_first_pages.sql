SELECT run_id, hop AS fetch_no, url, CASE WHEN page IS NULL THEN 'no_answer' ELSE coalesce(problem, 'ok') END AS outcome,
       status, card_count
FROM steps LEFT JOIN responses USING (run_id, url)
WHERE hop <= 11
